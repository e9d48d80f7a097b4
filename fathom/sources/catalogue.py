"""Text files without a declared schema as catalogue tables that are read by name.

A type is taken for a column only if every value is written the way that type writes it: '007'
or '+5' stay text, as turning them into numbers would lose something.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.session import scratch_path
from fathom.sources.tables import table_scan

#: What stands for null while a file is read, so that an empty text in quotes stays an empty text.
_NO_VALUE = "\x00null"
#: Texts are written and read back unchanged: blanks, quotes, backslashes and line breaks stay.
EXACT_TEXT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Types from the narrowest on, each with the pattern of its values.
_FORMS = {"int": r"-?[1-9][0-9]{0,8}|0", "bigint": r"-?[1-9][0-9]{0,17}|0", "double": r"-?(0|[1-9][0-9]{0,14})(\.[0-9]{1,15})?",
          "date": r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"}


def csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with every column as text; an empty field is null, two quotes are an empty text."""
    return spark.read.options(**EXACT_TEXT, nullValue=_NO_VALUE, emptyValue="", inferSchema="false").csv(path)


def inferred_types(texts: DataFrame, known: Mapping[str, str] | None = None, unused: str = "string") -> dict[str, str]:
    """The narrowest type that holds all values of each text column, found in one pass.

    `known` names columns whose type is fixed whatever they hold, such as keys and names. A column
    without any value gets the type `unused`.
    """
    known = known or {}
    open_columns = [c for c in texts.columns if c not in known]
    checks = [F.count(F.col(f"`{c}`")).alias(f"{k} values") for k, c in enumerate(open_columns)]
    for k, c in enumerate(open_columns):
        value = F.col(f"`{c}`")
        for kind, form in _FORMS.items():
            fits = F.when(value.isNotNull(), value.rlike(rf"\A(?:{form})\z") & value.try_cast(kind).isNotNull())
            checks.append(F.bool_and(fits).alias(f"{k} {kind}"))
    found = texts.agg(*checks).first() if checks else {}
    types = dict(known)
    for k, c in enumerate(open_columns):
        types[c] = unused if not found[f"{k} values"] else next((kind for kind in _FORMS if found[f"{k} {kind}"]), "string")
    return {c: types[c] for c in texts.columns}


def save_catalogue_table(rows: DataFrame, name: str) -> None:
    """Save `rows` as the catalogue table `name`, in place of an earlier one.

    The files go to a new folder each time, so queries that still read the earlier table can finish.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").option("path", scratch_path(spark, f"table-{name}")).saveAsTable(name)


def csv_to_catalogue(spark: SparkSession, path: str, name: str, known: Mapping[str, str] | None = None,
                     unused: str = "string") -> DataFrame:
    """Save a headered CSV as a catalogue table with inferred types, and return the table by its name."""
    texts = csv_texts(spark, path)
    types = inferred_types(texts, known, unused)
    save_catalogue_table(texts.select(*(F.col(f"`{c}`").cast(kind).alias(c) for c, kind in types.items())), name)
    return table_scan(spark, name)
