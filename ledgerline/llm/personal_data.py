"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers and bank accounts.

Regular expressions propose spans, validators confirm them (the Luhn sum of a card number, the mod-97 remainder of an
IBAN, the ranges of an address, the number of digits of a phone number), and words close to a span raise its score.
Kinds with a strict form count wherever they validate; numbers in national phone form count only next to such words.

Everything is built from Spark's own functions.  Positions follow from the lengths of the matches and of the text
between them, so no text is searched twice for the same place.  The expressions use possessive quantifiers and only
start where a run of their characters starts, which keeps them linear on long runs without changing what they match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span that are searched for context words.
NEARBY = 40


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str | None  # a character that every match holds
    score: float  # of a validated match; a context word nearby adds CONTEXT_SCORE
    context: str  # words, as a regular expression


CONTEXT_SCORE = 0.4


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _mod97(match: Column) -> Column:
    code = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(code, 5, 34), F.substring(code, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        digit = F.ascii(char) - 48
        return F.when(digit < 10, (rest * 10 + digit) % 97).otherwise((rest * 100 + digit - 7) % 97)

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


#: The countries whose account numbers have a length, so that a number ends where it should and not with the next word.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Two letters, two digits and the rest in fours, with or without spaces between them."""

    def of_length(length: int, countries: str) -> str:
        fours, more = divmod(length - 4, 4)
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{more}}}" if more else "")

    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(of_length(*x) for x in IBAN_LENGTHS.items())})(?![A-Za-z0-9])"


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        "@",
        0.9,
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets, ".", 0.7, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _luhn, None, 0.8, "card|visa|credit|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: F.length(_digits(match)).between(10, 15), "+", 0.8, "phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), _mod97, None, 0.8, "iban|account|konto|compte|cuenta"),
    Kind("local_phone", r"(?<![0-9+.-])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", lambda match: F.lit(True), None, 0.3, r"phone|\bcall\b|\btel\b|mobile|\bfax\b"),
)

SPAN = "struct<start:int,kind_order:int,end:int,kind:string,score:double>"


def _spans(kind: Kind, order: int, matches: Column, between: Column) -> Column:
    """The validated, scored spans of one kind from its matches and the pieces of text between them."""
    lengths = F.zip_with(F.transform(between, F.length), F.transform(matches, F.length), lambda gap, size: F.struct(gap.alias("gap"), F.coalesce(size, F.lit(0)).alias("size")))
    # Running positions are gathered in a string, which grows by copying bytes rather than array elements.
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("starts"))
    walked = F.aggregate(
        lengths,
        start,
        lambda done, x: F.struct((done["at"] + x["gap"] + x["size"]).alias("at"), F.concat(done["starts"], (done["at"] + x["gap"]).cast("string"), F.lit(" ")).alias("starts")),
        lambda done: F.split(done["starts"], " "),
    )

    def span(match: Column, i: Column) -> Column:
        near = F.concat(F.substring(F.get(between, i), -NEARBY, NEARBY), F.lit(" "), F.substring(F.get(between, i + 1), 1, NEARBY))
        score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(match.alias("match"), F.least(score, F.lit(1.0)).alias("score"), i.alias("i"))

    kept = F.filter(F.transform(matches, span), lambda s: kind.valid(s["match"]) & (s["score"] >= 0.5))
    # The starts are split once for each text, not for each span.
    return F.transform(
        F.arrays_zip(F.array(walked).alias("starts"), F.array(kept).alias("kept")),
        lambda pair: F.transform(
            pair["kept"],
            lambda s: F.struct(
                F.get(pair["starts"], s["i"]).cast("int").alias("start"),
                F.lit(order).alias("kind_order"),
                (F.get(pair["starts"], s["i"]).cast("int") + F.length(s["match"])).alias("end"),
                F.lit(kind.name).alias("kind"),
                s["score"].alias("score"),
            ),
        ),
    )[0]


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(doc, spans): each row of ``docs`` as a struct, and the spans found in its whole text.

    Spans are ordered by start, then by kind in the order of :data:`KINDS`; positions count code points, the end is
    exclusive.  A span in national phone form that overlaps another one is left out.  A null text counts as empty.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    rows = rows.withColumns(
        {
            f"{k.name}_found": F.when(F.contains("text", F.lit(k.needs)) if k.needs else F.lit(True), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).otherwise(none)
            for k in KINDS
        }
    )
    rows = rows.withColumns({f"{k.name}_between": F.when(F.size(f"{k.name}_found") > 0, F.split("text", k.pattern, -1)) for k in KINDS})
    rows = rows.select(
        "doc",
        *(
            F.when(F.col(f"{k.name}_between").isNotNull(), _spans(k, i, F.col(f"{k.name}_found"), F.col(f"{k.name}_between"))).otherwise(F.array().cast(f"array<{SPAN}>")).alias(k.name)
            for i, k in enumerate(KINDS)
        ),
    )
    strict = F.concat(*(k.name for k in KINDS[:-1]))
    local = F.filter(KINDS[-1].name, lambda a: ~F.exists("strict", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    return rows.withColumn("strict", strict).select("doc", F.array_sort(F.concat("strict", local)).alias("spans"))


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
