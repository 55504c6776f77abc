"""Write changed copies of the scanned tables, and report what was changed. The tables themselves stay as they are."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilscan.functions.rules import Rule
from veilscan.operators.cells import row_key
from veilscan.operators.links import EMAIL, usable_email
from veilscan.operators.masking import change_strings, mask_table, masked_cells, masked_copy, matches_of
from veilscan.operators.nested import string_leaves
from veilscan.plans.sync import materialize
from veilscan.sources.tables import ScanTable, is_string_type, quote

ERASED = "<ERASED>"


def mask_tables(tables: Sequence[ScanTable], rules: Sequence[Rule], path: str) -> DataFrame:
    """Write each table to ``path``/copy/name with personal data replaced by its type; returns the new cells.

    Every value is scanned once: the masked values are written with their counts, and both the copy and
    the returned rows are read from there.
    """
    cells = []
    for t in tables:
        masked = materialize(mask_table(t, rules), f"{path}/masked/{t.name}")
        masked_copy(t, masked).write.parquet(f"{path}/copy/{t.name}")
        cells.append(masked_cells(t, masked))
    return reduce(DataFrame.unionByName, cells)


def _emails_in_row(table: ScanTable) -> Column:
    """Every email address in the strings of a row, lower-cased, in a fixed order; keys of maps are left out."""
    leaves = [
        strings(F.col(quote(f.name))) for f in table.frame.schema.fields for path, strings in string_leaves(f.dataType, f.name) if "{key}" not in path
    ]
    none = F.array().cast("array<string>")
    strings = F.concat(none, *[F.coalesce(x, none) for x in leaves])
    found = F.transform(F.filter(strings, lambda s: s.contains("@")), lambda s: F.regexp_extract_all(s, F.lit(EMAIL.pattern), 0))
    return F.transform(F.flatten(found), F.lower)


def _erase(value: Column, erased: Column) -> Column:
    """``value`` with each email address that is in ``erased`` replaced."""
    found, gaps = matches_of(value, EMAIL.pattern)
    new = F.transform(found, lambda m: F.when(F.array_contains(erased, F.lower(m)), ERASED).otherwise(m))
    return F.when(value.isNotNull(), F.array_join(F.zip_with(gaps, new, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), ""))


def erase_people(tables: Sequence[ScanTable], people: DataFrame, before: dt.datetime, path: str, person: str = "contact_id") -> DataFrame:
    """Write copies of ``tables`` without the people not updated since ``before``; returns each deleted or changed row.

    ``people`` has the ``person`` column, email and updated_at. Rows of these people are deleted wherever a table
    has that column. Their addresses are erased from all other rows, inside arrays and structs too, unless someone
    who stays has the same one. Rows without a person are never deleted.
    """
    expired = F.coalesce(F.col("updated_at") < F.lit(before), F.lit(False))
    by_email = people.select(person, expired.alias("gone"), usable_email(F.col("email")).alias("email"))
    gone = materialize(by_email.where("gone").select(person).distinct(), f"{path}/people")
    emails = by_email.where("email IS NOT NULL").groupBy("email").agg(F.min("gone").alias("gone")).where("gone").select("email")
    emails = materialize(emails, f"{path}/emails")
    report = []
    for t in tables:
        named = [F.lit(t.db).alias("db"), F.lit(t.name).alias("table_name"), "row_key"]
        key, left = row_key(t.frame, t.key_column).alias("row_key"), t.frame
        if person in left.columns:
            deleted = left.join(gone, person, "left_semi").select(key).distinct()
            report.append(deleted.select(*named, F.lit("DELETED").alias("action"), F.lit(0).alias("n_replaced")))
            left = left.join(gone, person, "left_anti").select(t.frame.columns)
        # A row delivered twice finds the same addresses at the same places, which count once.
        found = left.select(key, F.posexplode(_emails_in_row(t)).alias("place", "email")).distinct()
        found = materialize(found.join(emails, "email"), f"{path}/found/{t.name}")
        counts = found.groupBy("row_key").agg(F.count(F.lit(1)).cast("int").alias("n_replaced"))
        report.append(counts.select(*named, F.lit("REDACTED").alias("action"), "n_replaced"))
        of_row = found.groupBy(F.col("row_key").alias("_row")).agg(F.collect_set("email").alias("_erased"))
        joined = left.join(of_row, row_key(left, t.key_column).eqNullSafe(F.col("_row")), "left")

        def changed(f) -> Column:
            value = F.col(quote(f.name))
            if not is_string_type(f.dataType):
                return value
            new = change_strings(value, f.dataType, lambda s: _erase(s, F.col("_erased")))
            return F.when(F.col("_erased").isNull(), value).otherwise(new).cast(f.dataType).alias(f.name)

        joined.select([changed(f) for f in t.frame.schema.fields]).write.parquet(f"{path}/copy/{t.name}")
    return reduce(DataFrame.unionByName, report)
