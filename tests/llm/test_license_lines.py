"""Lines that mention a licence, against a plain search line by line; the texts are made up."""

import random
import re

from ledgerline.llm.license_scan import notice_lines


def test_notice_lines_are_those_that_mention_a_licence():
    draw = random.Random(1)
    for _ in range(300):
        text = b"".join(draw.choice([b"\n", b"a ", b"LICENSE", b"licence ", b"licen", b"Permission", b"redistributed", "é".encode()]) for _ in range(draw.randrange(30)))
        assert notice_lines(text) == [line for line in text.split(b"\n") if re.search(rb"(?i)licen[cs]|permission|redistribut", line)]
