"""Building raw product rows for days: the shared core of backfill, sync and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules, values
from ..operators.footprints import with_geometry
from ..operators.lines import kept_rows
from ..operators.products import raw_rows
from ..sources import records as rec
from ..sources import tables

RAW_KEYS = ("mission", "platform", "day", "generation", "source_key")


def raw_with_geometry(kept: DataFrame, records: DataFrame) -> DataFrame:
    """Raw rows of kept lines with WKB ``geometry``, ``bbox`` and ``geometry_type``, less the texts these were made from."""
    return with_geometry(raw_rows(kept, records)).drop("geojson", "wkt")


def built_rows(spark: SparkSession, tables_dir: str, drop_prelaunch: bool = True,
               exclusions=None) -> DataFrame:
    """Raw rows (with geometry) of every platform-day's newest catalogue file."""
    return rows_built_from(tables.catalog_rows(spark, tables_dir), tables.odata_pages(spark, tables_dir), drop_prelaunch, exclusions)


def rows_built_from(lines: DataFrame, pages: DataFrame, drop_prelaunch: bool = True, exclusions=None) -> DataFrame:
    """Raw rows (with geometry) of the newest file of every platform-day among catalogue ``lines``."""
    kept = kept_rows(lines, newest=True, drop_prelaunch=drop_prelaunch, exclusions=exclusions)
    return raw_with_geometry(kept, rec.latest_records(pages))


def without_failed_days(raw: DataFrame) -> DataFrame:
    """Raw rows less those of days that hold a time nobody can read; such days aren't built."""
    failed = raw.where("bad_time").select("source_key").distinct()
    # one row per file at most; joined otherwise, all raw rows would be shuffled for it
    return raw.join(F.broadcast(failed), "source_key", "left_anti")


def stored_columns(raw: DataFrame, types: dict[str, list[tuple[str, str, str]]]) -> DataFrame:
    """The stored raw layout: keys, fixed columns, typed attribute columns, geometry, bbox.

    ``types`` maps each mission to its (attribute, type, column) list
    (see :func:`attributes.mission_types`); a mission's rows get its columns,
    columns of other missions are null.
    """
    all_cols: dict[str, str] = {}
    for entries in types.values():
        for _, type_name, column in entries:
            prev = all_cols.get(column)
            all_cols[column] = type_name if prev in (None, type_name) else "string"
    # each way to write a value is one field of every entry, filled for the names that need it: written out for
    # each column instead, the rules for values would make plans that take seconds to build
    forms: dict[tuple[bool, str], list[str]] = {}
    for entries in types.values():
        for attribute, type_name, column in entries:
            forms.setdefault((all_cols[column] == type_name, type_name), []).append(attribute)
    field = {form: f"v{i}" for i, form in enumerate(forms)}

    def written(a: F.Column) -> F.Column:
        return F.struct(a["name"].alias("name"), *(
            F.when(a["name"].isin(names), (values.typed_value if own else values.typed_text)(a["value"], a["kind"], type_name)).alias(field[own, type_name])
            for (own, type_name), names in forms.items()))

    parsed = raw.withColumn("_attrs", F.reverse(F.transform(F.transform(
        F.from_json("attributes_json", "array<string>"), values.attribute_struct), written)))
    parsed = parsed.withColumn("_names", F.transform("_attrs", lambda a: a["name"]))
    cols = []
    for column in sorted(all_cols):
        out_type = all_cols[column]
        expr = F.lit(None).cast(out_type)
        for mission, entries in types.items():
            for attribute, type_name, col_name in entries:
                if col_name == column:
                    last = F.get("_attrs", F.array_position("_names", attribute).cast("int") - 1)
                    expr = F.when(F.col("mission") == mission, last[field[out_type == type_name, type_name]]).otherwise(expr)
        cols.append(expr.cast(out_type).alias(column))
    extra = ["geometry_type"] if "geometry_type" in raw.columns else []
    return parsed.select(*RAW_KEYS, *rules.FIXED_NAMES, *cols, "geometry", "bbox", *extra)


def mission_layout(types: dict[str, list[tuple[str, str, str]]]) -> dict[str, list[str]]:
    """Stored columns of each mission's files: keys, fixed, its attributes, geometry."""
    return {m: [*RAW_KEYS, *rules.FIXED_NAMES, *sorted(c for _, _, c in entries), "geometry", "bbox"]
            for m, entries in types.items()}
