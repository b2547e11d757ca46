"""Statistics published as CSV files and JSON arrays, merged into one typed table.

Files differ in their columns, so they are merged by column name. Values stay
text until then, which keeps line breaks inside quotes, codes with leading
zeros and the digits of numbers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from zonalake.functions.text import decade_years, trimmed_or_null, year_number

# Columns that a table without a heading there gets from spreadsheets and from Spark.
UNNAMED = re.compile(r"unnamed\b.*|unnamed_\d+$|_c\d+$|\s*$", re.IGNORECASE)
DISTRICT_STATISTICS = ("source string, state_ut string, decade_from int, decade_to int, year int, change_type string, old_name string, "
                       "new_name string, old_districts string, new_district string, unit_kind string, unit_id int, vulnerability double, "
                       "hazard double, exposure double")


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """CSV files that share one heading line, all columns as text. Values in double
    quotes may hold commas, line breaks and doubled quotes. Tables with different
    headings belong in folders of their own."""
    return spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', recursiveFileLookup=True)


def read_json_texts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Files that each hold one JSON array of objects, as text columns; an absent key is null."""
    objects = f"array<struct<{','.join(f'`{c}`: string' for c in columns)}>>"
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return files.select(F.explode(F.from_json("value", objects)).alias("record")).select("record.*")


def merged_by_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All records with their table's name in `source` and null where a table lacks a
    column. Text is trimmed, blank text is null, columns without a name are dropped,
    then records without any value."""
    def cleaned(name: str, rows: DataFrame) -> DataFrame:
        named = [c for c in rows.columns if not UNNAMED.match(c)]
        rows = rows.select(*[trimmed_or_null(F.col(f"`{c}`")).alias(c) for c in named])
        return rows.where(F.coalesce(*[F.col(f"`{c}`") for c in named]).isNotNull()).withColumn("source", F.lit(name))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (cleaned(*t) for t in tables.items()))


def typed(rows: DataFrame, schema: str = DISTRICT_STATISTICS) -> DataFrame:
    """The columns of `schema` from text columns of the same name; those absent are
    null. `decade_from` and `decade_to` come from `decade`. What is no number is null."""
    start, end = decade_years("decade") if "decade" in rows.columns else (F.lit(None), F.lit(None))
    made = {"decade_from": start, "decade_to": end}

    def column(field):
        if field.name in made or field.name not in rows.columns:
            return made.get(field.name, F.lit(None)).cast(field.dataType)
        if field.name == "year":
            return year_number("year")
        if isinstance(field.dataType, StringType):
            return F.col(field.name)
        if isinstance(field.dataType, IntegerType):  # '12.0' is 12
            return F.col(field.name).try_cast("decimal(38,10)").try_cast("int")
        return F.col(field.name).try_cast(field.dataType)
    return rows.select(*[column(f).alias(f.name) for f in StructType.fromDDL(schema)])


def load_statistics(spark: SparkSession, csv: Mapping[str, str], json: Mapping[str, str], schema: str = DISTRICT_STATISTICS) -> DataFrame:
    """One typed table from folders of CSV files and of JSON arrays, given by the name of their table."""
    columns = StructType.fromDDL(schema).names
    tables = {name: read_csv_texts(spark, path) for name, path in csv.items()}
    tables |= {name: read_json_texts(spark, path, [*columns, "decade"]) for name, path in json.items()}
    return typed(merged_by_name(tables), schema)
