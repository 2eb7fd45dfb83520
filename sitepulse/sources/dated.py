"""Tables kept in one folder per date, so that single dates can be replaced.

A write puts its rows into folders of its own. A numbered manifest then says
which folder holds which date; the newest manifest is the table. It appears in
one rename, so readers see either all of a write or nothing, and a write that
stops midway leaves every date readable. Two writers can't both create the next
manifest: the second one fails and can start again.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitepulse.session import new_run_id


@dataclass(frozen=True)
class Manifest:
    """``folders``: the folder of each date (yyyy-mm-dd); ``inputs``: size and time of the input files that were read."""

    version: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    inputs: dict[str, list[int]] = field(default_factory=dict)


class DatedTable:
    """The table ``name`` under ``root``, with its dates in column ``by``."""

    def __init__(self, spark: SparkSession, root: str, name: str, by: str):
        self.spark, self.path, self.by = spark, f"{root.rstrip('/')}/{name}", by
        self._jvm, self._conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def _file(self, name: str):
        path = self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self._conf)

    def manifest(self) -> Manifest:
        """The newest manifest; an empty one if the table was never written."""
        folder, fs = self._file("_manifests")
        names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        names = sorted(x for x in names if x.endswith(".json"))
        if not names:
            return Manifest()
        path, fs = self._file(f"_manifests/{names[-1]}")
        stream = fs.open(path)
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Manifest(**json.loads(text))

    def dates(self) -> set[dt.date]:
        return {dt.date.fromisoformat(x) for x in self.manifest().folders}

    def read(self, start: dt.date | None = None, end: dt.date | None = None, dates: set[dt.date] | None = None) -> DataFrame:
        """Rows of a date range or of some dates; other dates' folders aren't opened."""
        manifest = self.manifest()
        if manifest.schema is None:
            raise LookupError(f"{self.path} has no rows yet")
        chosen = [folder for day, folder in sorted(manifest.folders.items())
                  if (start is None or day >= start.isoformat()) and (end is None or day <= end.isoformat()) and (dates is None or dt.date.fromisoformat(day) in dates)]
        schema = StructType.fromJson(manifest.schema)
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{x}" for x in chosen])

    def replace(self, rows: DataFrame, dates: set[dt.date] | None = None, inputs: dict[str, list[int]] | None = None) -> Manifest:
        """Replace the whole table or, given ``dates``, these dates only; a date without rows is gone afterwards.

        ``inputs`` are noted as read. Nothing is written if nothing changes.
        """
        old = self.manifest()
        if dates is not None:
            if not dates and not inputs:
                return old
            rows = rows.where(F.col(self.by).isin(*dates)) if dates else rows.limit(0)
        folder = f"rows-{new_run_id()}"
        rows.withColumn("_date", F.col(self.by)).repartition("_date", F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.partitionBy("_date").parquet(f"{self.path}/{folder}")
        path, fs = self._file(folder)
        names = [x.getPath().getName() for x in fs.listStatus(path) if x.isDirectory()]
        written = {x.removeprefix("_date="): f"{folder}/{x}" for x in names if x.startswith("_date=")}
        kept = {} if dates is None else {k: v for k, v in old.folders.items() if dt.date.fromisoformat(k) not in dates}
        return self._publish(Manifest(old.version + 1, json.loads(rows.schema.json()), kept | written, {**old.inputs, **(inputs or {})} if dates is not None else inputs or {}))

    def superseded(self) -> list[str]:
        """Folders that the table no longer needs, for whoever looks after the storage; nothing is removed here."""
        path, fs = self._file("")
        used = {x.split("/")[0] for x in self.manifest().folders.values()}
        return [x.getPath().toString() for x in (fs.listStatus(path) if fs.exists(path) else []) if x.getPath().getName().startswith("rows-") and x.getPath().getName() not in used]

    def _publish(self, manifest: Manifest) -> Manifest:
        draft, fs = self._file(f"_manifests/{new_run_id()}.draft")
        final, _ = self._file(f"_manifests/{manifest.version:010d}.json")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(manifest.__dict__).encode()))
        stream.close()
        none = self.spark.sparkContext._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), self._conf).rename(draft, final, none)
        return manifest


def input_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Size and modification time of every data file under an input path."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    found, files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True), {}
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files[status.getPath().toString()] = [status.getLen(), status.getModificationTime()]
    return files
