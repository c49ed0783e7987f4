"""Which files a stored table consists of: a log beside its folders.

A writer puts new files beside the old ones, then adds an entry to ``<table>/_log`` that lists
all files of the table as it is from now on. Spark marks an entry as complete once it is written
whole, and readers follow the last complete one. So a run that stops at any point changes nothing
for readers, no file that an entry lists is ever changed or removed, and earlier states of the
table stay readable. A table has one writer at a time.

An entry has a row per file: its ``part`` (all files of a part are replaced together), place,
number of rows, columns, extent, and the range of times and boxes of each of its row groups, so
that a search opens only files that can hold what it looks for.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.ordering import union_by_name
from ..session import filesystem

LOG = "_log"
GROUPS = "array<struct<rows:bigint,first:timestamp,last:timestamp,xmin:double,ymin:double,xmax:double,ymax:double>>"
ENTRY = ("part string, file string, rows bigint, xmin double, ymin double, xmax double, ymax double, "
         f"geometry_types array<string>, parts map<string,string>, columns string, groups {GROUPS}")
NAMES = ("part", "file", "rows", "xmin", "ymin", "xmax", "ymax", "geometry_types", "parts", "columns", "groups")


def entries(table: str) -> dict[int, bool]:
    """Numbers of the table's entries, and whether each is complete."""
    fs, root = filesystem(f"{table}/{LOG}")
    found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    return {int(i.base_name): fs.get_file_info(f"{i.path}/_SUCCESS").type == pafs.FileType.File
            for i in found if i.base_name.isdigit()}


def files(spark: SparkSession, table: str, entry: int | None = None) -> DataFrame:
    """The table's files as of its last complete entry (or of ``entry``); no rows before the first."""
    complete = [n for n, done in entries(table).items() if done]
    if entry is None and not complete:
        return spark.createDataFrame([], ENTRY)
    return spark.read.schema(ENTRY).parquet(f"{table}/{LOG}/{entry or max(complete):08d}")


def commit(spark: SparkSession, table: str, added: Iterable[dict], emptied: Iterable[str] = ()) -> None:
    """Make ``added`` the files of their parts, and leave the ``emptied`` parts without any; other parts stay."""
    new = spark.createDataFrame([tuple(f.get(n) for n in NAMES) for f in added], ENTRY)
    gone = new.select("part").unionByName(spark.createDataFrame([(p,) for p in emptied], "part string")).distinct()
    known = entries(table)
    state = files(spark, table).join(gone, "part", "left_anti").select(*NAMES).unionByName(new)
    state.coalesce(1).write.mode("error").parquet(f"{table}/{LOG}/{max(known, default=0) + 1:08d}")


def able_to_hold(start: str | None = None, end: str | None = None, box: Sequence[float] | None = None) -> Column:
    """Whether a file can hold rows of a time in [start, end) whose box overlaps ``box`` (xmin, ymin, xmax, ymax)."""
    def fits(group: Column) -> Column:
        tests = [F.lit(True)]
        if start is not None:
            tests.append(group["last"] >= F.to_timestamp(F.lit(start)))
        if end is not None:
            tests.append(group["first"] < F.to_timestamp(F.lit(end)))
        if box is not None:
            xmin, ymin, xmax, ymax = (float(b) for b in box)
            tests += [group["xmin"] < xmax, group["ymin"] < ymax, group["xmax"] > xmin, group["ymax"] > ymin]
        # a range that the footer doesn't give says nothing
        return reduce(Column.__and__, (F.coalesce(t, F.lit(True)) for t in tests))

    return F.exists("groups", fits)


def read(table: str, chosen: DataFrame) -> DataFrame:
    """Rows of some of the table's ``files``, columns matched by name and absent ones null.

    Columns that files hold as different types become text. Without a chosen file the result is
    empty, with the columns of the table's other or earlier files; it has none if there never was one.
    """
    spark, paths = chosen.sparkSession, {}
    for f in chosen.select("columns", "file").collect():
        paths.setdefault(f.columns, []).append(f"{table}/{f.file}")
    if not paths:
        complete = sorted((n for n, done in entries(table).items() if done), reverse=True)
        last = next(filter(None, (files(spark, table, n).select("columns", "parts").first() for n in complete)), None)
        fields = [*StructType.fromJson(json.loads(last.columns)), *(StructField(p, StringType()) for p in last.parts)] if last else []
        return spark.createDataFrame([], StructType(fields))
    schemas = [StructType.fromJson(json.loads(c)) for c in paths]
    types = {(f.name, f.dataType.simpleString()): f for s in schemas for f in s}
    load = lambda schema, own: spark.read.schema(schema).option("basePath", table).parquet(*own)
    if len(types) == len({name for name, _ in types}):
        return load(StructType(list(types.values())), [p for own in paths.values() for p in own])
    return reduce(union_by_name, (load(s, own) for s, own in zip(schemas, paths.values())))
