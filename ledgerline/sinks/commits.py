"""Several tables that change together: one commit record, which the readers of all of them follow.

Every load writes the new rows of each table to a folder of their own and then publishes a record that lists, for each
table, the folders that make up its content.  Readers take the folders of the newest record, so they see all of a load
or nothing of it, wherever it was stopped.  A record is published by renaming a finished file to the next free number.
Two writers can't both take that number: the later one fails, and its rows stay unseen.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sinks import tables as sink

_RECORDS = "_commits"


class CommitConflict(RuntimeError):
    """Raised when another writer has committed to the same tables since this load began."""


class TableGroup:
    """Tables under one folder with declared schemas (names mapped to DDL text or types).

    An instance reads one state of all tables, that of the newest commit when it was made or last committed;
    :meth:`refresh` moves on to the newest.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str | T.StructType]):
        self.spark, self.path = spark, path.rstrip("/")
        self.schemas = {name: T.StructType.fromDDL(s) if isinstance(s, str) else s for name, s in schemas.items()}
        self.refresh()

    def refresh(self) -> None:
        """Take the newest commit as the state to read and to build on."""
        folder = f"{self.path}/{_RECORDS}"
        fs, p = sink._path(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        self.version = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        self.folders: dict[str, list[str]] = {}
        if self.version:
            lines = self.spark.read.text(self._record(self.version), wholetext=True).collect()
            self.folders = json.loads(lines[0][0])

    def _record(self, version: int) -> str:
        return f"{self.path}/{_RECORDS}/{version:012d}.json"

    def read(self, table: str) -> DataFrame:
        """The content of ``table`` in this state (empty, with its schema, before its first rows)."""
        folders = [f"{self.path}/{f}" for f in self.folders.get(table, [])]
        schema = self.schemas[table]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, rows: Mapping[str, DataFrame], replace: bool = False) -> int:
        """Add ``rows`` to their tables, or with ``replace`` make them the whole content of these tables, all at once.

        Columns are taken by name and must have the declared types.  Returns the number of the commit.
        """
        load = uuid.uuid4().hex
        folders = {name: list(parts) for name, parts in self.folders.items()}
        for table, df in rows.items():
            declared = self.schemas[table]
            df = df.select(*declared.names)
            if [f.dataType for f in df.schema] != [f.dataType for f in declared]:
                raise sink.ConstraintViolation(f"{table}: {df.schema.simpleString()} instead of {declared.simpleString()}")
            df.write.mode("errorifexists").parquet(f"{self.path}/{table}/load={load}")
            folders[table] = ([] if replace else folders.get(table, [])) + [f"{table}/load={load}"]
        self._publish(folders, self.version + 1)
        self.version, self.folders = self.version + 1, folders
        return self.version

    def _publish(self, folders: dict[str, list[str]], version: int) -> None:
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        fs, draft = sink._path(self.spark, f"{self.path}/{_RECORDS}/.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(draft, jvm.org.apache.hadoop.fs.Path(self._record(version)), no_options)
        except Exception as error:
            if "FileAlreadyExists" in str(error):
                raise CommitConflict(f"commit {version} of {self.path} was made by another writer") from error
            raise
