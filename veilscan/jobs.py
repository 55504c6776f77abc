"""Ready-made jobs over a folder of Parquet tables.

Each job takes a session and the folder that holds the tables (one
``{name}.parquet`` per table) and returns a DataFrame. The scanned database is
``crm`` with tables contacts, tickets and payments, keyed by their first
column; the catalog, metadata-search, reply, tag-log, rule and dictionary
tables sit in the same folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilscan.functions.rules import builtin_rules
from veilscan.operators import cells as C
from veilscan.operators import detect as D
from veilscan.operators import labels as L
from veilscan.operators import verdicts as V
from veilscan.operators.dictionary import detect_terms
from veilscan.operators.sampling import sample_columns as sample_cells
from veilscan.plans import scan as S
from veilscan.plans.settings import ScanSettings
from veilscan.sources import tables as T

SCAN_DB = "crm"
SCAN_TABLES = ("contacts", "tickets", "payments")
#: Customers last updated before this time are past their retention time.
RETENTION_START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return T.read_table(spark, f"{root.rstrip('/')}/{name}.parquet")


def scan_targets(spark: SparkSession, root: str, names=SCAN_TABLES) -> list[T.ScanTable]:
    return T.open_tables(spark, SCAN_DB, names, root=root)


def database_tables(spark: SparkSession, root: str, db: str = SCAN_DB) -> list[T.ScanTable]:
    """Every table that the catalog export lists for ``db``, temporary views left out."""
    listed = T.list_tables(table(spark, root, "catalog_columns")).where(F.col("db") == db)
    names = [r.table_name for r in listed.select("table_name").orderBy("table_name").collect()]
    return T.open_tables(spark, db, names, root=root)


def all_cells(spark: SparkSession, root: str) -> DataFrame:
    return C.to_cells(spark, scan_targets(spark, root))


def rules_in_force(spark: SparkSession, root: str):
    return S.scan_rules_in_force(table(spark, root, "scan_rules"))


# --- sources -----------------------------------------------------------------

def list_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.list_tables(table(spark, root, "catalog_columns"))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "tickets")


def string_columns(spark: SparkSession, root: str) -> DataFrame:
    return T.string_columns(spark, scan_targets(spark, root))


def catalog_string_columns(spark: SparkSession, root: str) -> DataFrame:
    return T.catalog_string_columns(table(spark, root, "catalog_columns"))


def unsupported_columns(spark: SparkSession, root: str) -> DataFrame:
    return T.unsupported_columns(table(spark, root, "catalog_columns"))


# --- cells -------------------------------------------------------------------

def to_cells(spark: SparkSession, root: str) -> DataFrame:
    return all_cells(spark, root)


def drop_blank(spark: SparkSession, root: str) -> DataFrame:
    return C.drop_blank(all_cells(spark, root))


def guard_short(spark: SparkSession, root: str) -> DataFrame:
    return C.guard_short(all_cells(spark, root))


def sample_columns(spark: SparkSession, root: str) -> DataFrame:
    return sample_cells(all_cells(spark, root)).select(*C.CELL_KEY, "value", "pos")


# --- detection ---------------------------------------------------------------

def _detect(spark: SparkSession, root: str, *detectors: str) -> DataFrame:
    return D.detect(all_cells(spark, root), builtin_rules(*detectors))


def detect_email(spark, root):
    return _detect(spark, root, "email")


def detect_credit_card(spark, root):
    return _detect(spark, root, "credit_card")


def detect_phone(spark, root):
    return _detect(spark, root, "phone")


def detect_ip(spark, root):
    return _detect(spark, root, "ip")


def detect_url(spark, root):
    return _detect(spark, root, "url")


def detect_datetime(spark, root):
    return _detect(spark, root, "datetime")


def detect_iban(spark, root):
    return _detect(spark, root, "iban")


def detect_us_tax_id(spark, root):
    return _detect(spark, root, "us_tax_id")


def detect_contextual_id(spark, root):
    return _detect(spark, root, "contextual_id")


def detect_health_id(spark, root):
    return _detect(spark, root, "health_id")


def detect_crypto(spark, root):
    return _detect(spark, root, "crypto")


def detect_person(spark: SparkSession, root: str) -> DataFrame:
    cells = all_cells(spark, root)
    by_title = D.detect(cells, builtin_rules("person"))
    by_name = detect_terms(cells, table(spark, root, "term_dictionary"), {"person_dict": "PERSON"})
    return by_title.unionByName(by_name)


def detect_place_group(spark: SparkSession, root: str) -> DataFrame:
    rules = {"location_dict": "LOCATION", "nrp_dict": "NRP"}
    return detect_terms(all_cells(spark, root), table(spark, root, "term_dictionary"), rules)


def detect_custom(spark: SparkSession, root: str) -> DataFrame:
    from veilscan.functions.rules import user_rules

    return D.detect(all_cells(spark, root), user_rules(table(spark, root, "scan_rules")))


def validate_scan_settings(spark: SparkSession, root: str) -> DataFrame:
    from veilscan.functions.rules import validate_rules

    return validate_rules(table(spark, root, "scan_rules"))


# --- labels ------------------------------------------------------------------

def _findings(spark: SparkSession, root: str) -> DataFrame:
    found = D.analyze(all_cells(spark, root), rules_in_force(spark, root))
    return D.distinct_cells(found.drop("value"))


def analyze_values(spark, root):
    return _findings(spark, root).select(*C.CELL_KEY, "findings", "error")


def apply_threshold(spark, root):
    return L.apply_threshold(_findings(spark, root)).select(*C.CELL_KEY, "findings")


def ignore_entities(spark, root):
    f = L.ignore_entities(L.apply_threshold(_findings(spark, root)))
    return f.select(*C.CELL_KEY, "findings")


def top_finding(spark, root):
    f = L.top_finding(L.apply_threshold(_findings(spark, root)))
    return f.select(*C.CELL_KEY, "label", "label_after_top")


def _classified(spark: SparkSession, root: str) -> DataFrame:
    labelled = L.classify_values(all_cells(spark, root), rules_in_force(spark, root))
    return D.distinct_cells(labelled.drop("value"))


def classify_values(spark, root):
    return _classified(spark, root).select(*C.CELL_KEY, "label", "error")


def keep_hits(spark, root):
    return L.keep_hits(_classified(spark, root)).select(*C.CELL_KEY, "label")


# --- verdicts ----------------------------------------------------------------

def _labelled_sample(spark: SparkSession, root: str, settings=ScanSettings()) -> DataFrame:
    return S.labelled_sample(spark, scan_targets(spark, root), rules_in_force(spark, root), settings)


def sample_sizes(spark, root):
    cols = T.string_columns(spark, scan_targets(spark, root))
    return V.sample_sizes(cols, _labelled_sample(spark, root))


def entity_votes(spark, root):
    return V.entity_votes(_labelled_sample(spark, root))


def dominant_entity(spark, root):
    return V.dominant_entity(V.entity_votes(_labelled_sample(spark, root)))


def column_verdicts(spark, root):
    targets = scan_targets(spark, root)
    return S.scan_table(spark, targets, rules_in_force(spark, root))


def table_verdicts(spark, root):
    """Table verdicts as the database scan writes them, read back."""
    return _database_scan(spark, root).run().table_verdicts()


def scan_table(spark, root):
    targets = scan_targets(spark, root, ["tickets"])
    return S.scan_table(spark, targets, rules_in_force(spark, root))


def _database_scan(spark, root, settings=ScanSettings(), run_id=None) -> S.DatabaseScan:
    return S.DatabaseScan(
        spark, database_tables(spark, root, settings.database_name), table(spark, root, "scan_rules"), settings, run_id
    )


def scan_database(spark, root):
    return _database_scan(spark, root).run().column_verdicts()


def full_scan_database(spark, root):
    return _database_scan(spark, root, ScanSettings(sample_rows=None)).run().column_verdicts()


def scan_database_unkeyed(spark, root):
    return _database_scan(spark, root, ScanSettings(keyed=False)).run().column_verdicts()


def resume_database_scan(spark, root):
    """Scan table by table, stop between the second one's two writes, then restart the same run to the end."""
    settings = ScanSettings(max_parallel_tables=1)
    first = _database_scan(spark, root, settings).run(stop_after=1, stop_before_commit=True)
    return _database_scan(spark, root, settings, first.run_id).run().column_verdicts()


def scan_nested_columns(spark, root):
    """Verdicts for the strings inside array, map and struct columns."""
    from veilscan.operators.nested import scan_nested_columns as scan

    return scan(spark, scan_targets(spark, root), rules_in_force(spark, root))


def decide_pii_columns(spark, root):
    """Which string columns hold personal data in at least 5% of their values, from growing samples."""
    from veilscan.plans.decide import decide_pii_columns as decide

    return decide(spark, scan_targets(spark, root), rules_in_force(spark, root))


def threshold_sweep(spark, root):
    return S.threshold_sweep(spark, scan_targets(spark, root), rules_in_force(spark, root))


# --- metadata and tagging ----------------------------------------------------

def tag_log_for(spark: SparkSession, root: str, job: str, run_id: str):
    """The folder's tag log, with this run's appends kept in the shared folder."""
    from veilscan.session import job_path
    from veilscan.sources.metadata import TagLog

    return TagLog(spark, table(spark, root, "tag_log"), job_path(spark, job, run_id, "tag_log"))


def tag_sync_for(spark: SparkSession, root: str, job: str, run_id: str | None = None, tag_log=None):
    """A tag sync over the folder's search hits, lookups and recorded service replies.

    Without ``tag_log`` the run appends to a log of its own over the folder's tag log.
    """
    from veilscan.plans.sync import TagSync
    from veilscan.session import new_run_id
    from veilscan.sources.metadata import RecordedService

    run_id = run_id or new_run_id()
    replies = table(spark, root, "api_replies")
    return TagSync(
        spark, table(spark, root, "entity_hits"), table(spark, root, "entity_lookups"), replies,
        RecordedService(replies), tag_log or tag_log_for(spark, root, job, run_id), run_id, job,
    )


def read_entities(spark: SparkSession, root: str) -> DataFrame:
    from veilscan.sources.metadata import read_entities as entities

    return entities(table(spark, root, "entity_hits"))


def duplicate_entity_names(spark: SparkSession, root: str) -> DataFrame:
    from veilscan.operators.tagging import duplicate_entity_names as dups
    from veilscan.sources.metadata import read_entities as entities

    return dups(entities(table(spark, root, "entity_hits")))


def catalog_tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per db, scannable catalog columns with a metadata entity and with the PII tag."""
    from veilscan.operators import tagging as G

    cols = T.catalog_string_columns(table(spark, root, "catalog_columns")).where("scannable")
    requests = G.column_requests(cols.select("db", "table_name", "column_name", F.lit(None).cast("string").alias("entity")))
    sync = tag_sync_for(spark, root, "catalog_tag_coverage")
    state = G.with_tag_state(sync.resolve(requests), sync.tag_log.frame())
    return G.catalog_tag_coverage(state)


def scan_and_tag(spark: SparkSession, root: str, settings_json: str | None = None) -> DataFrame:
    """Read settings, scan the database they name, then tag its flagged columns and tables.

    Tables that fail are rows of the scan's table verdicts; requests that fail
    are rows with their outcome. Settings keys that are missing take defaults.
    """
    from veilscan.operators.tagging import tag_requests
    from veilscan.plans.settings import parse_settings

    settings = parse_settings(settings_json)
    verdicts = _database_scan(spark, root, settings).run().column_verdicts()
    outcomes = tag_sync_for(spark, root, "scan_and_tag").run(tag_requests(verdicts))
    return outcomes.select("type_name", "name_key", "entity", "guid", "outcome")


def tag_by_comment(spark: SparkSession, root: str) -> DataFrame:
    """Tag columns whose catalog comment names personal data, and their tables; no values are read."""
    from veilscan.operators.comments import comment_verdicts
    from veilscan.operators.tagging import tag_requests

    requests = tag_requests(comment_verdicts(table(spark, root, "column_comments")))
    outcomes = tag_sync_for(spark, root, "tag_by_comment").run(requests)
    return outcomes.select("type_name", "name_key", "entity", "guid", "outcome")


def fetch_entities(spark: SparkSession, root: str) -> DataFrame:
    """What a search, and a lookup where needed, answered for each flagged column and table."""
    from veilscan.operators.history import flagged_columns
    from veilscan.operators.tagging import tag_requests
    from veilscan.plans.fetch import fetch_entities as fetch
    from veilscan.session import job_path, new_run_id
    from veilscan.sources.metadata import RecordedService

    service = RecordedService(*(table(spark, root, name) for name in ("api_replies", "entity_hits", "lookup_replies")))
    requests = tag_requests(flagged_columns(table(spark, root, "scan_verdicts")))
    return fetch(requests, service, job_path(spark, "fetch_entities", new_run_id())).summary


def lost_pii_tags(spark: SparkSession, root: str) -> DataFrame:
    """Entities that no longer carry the PII tag a sync gave them."""
    from veilscan.operators.tagging import lost_tags

    return lost_tags(*(table(spark, root, name) for name in ("tag_log", "entity_hits", "lookup_replies")))


# --- scan history ------------------------------------------------------------

def pii_changes(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts that judge a column differently from the scan before."""
    from veilscan.operators.history import pii_changes as changes

    return changes(table(spark, root, "scan_verdicts"))


def rescan_queue(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse tables that were never scanned, failed last time or have new columns."""
    from veilscan.operators.history import rescan_queue as queue

    return queue(table(spark, root, "catalog_columns"), table(spark, root, "scan_verdicts"))


def suggest_pii_columns(spark: SparkSession, root: str) -> DataFrame:
    """Never scanned columns whose namesakes hold personal data."""
    from veilscan.operators.history import suggest_pii_columns as suggest

    return suggest(table(spark, root, "catalog_columns"), table(spark, root, "scan_verdicts"))


def pii_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How many columns of each database were known to hold personal data, month by month."""
    from veilscan.operators.history import pii_status_by_month as by_month

    return by_month(table(spark, root, "scan_verdicts"))


# --- profiles and prevalence -------------------------------------------------

def _scan_columns(spark: SparkSession, root: str) -> DataFrame:
    return T.string_columns(spark, scan_targets(spark, root))


def column_profile(spark, root):
    from veilscan.operators.profile import column_profile as profile

    return profile(all_cells(spark, root), _scan_columns(spark, root))


def frequent_values(spark, root):
    from veilscan.operators.profile import frequent_values as frequent

    return frequent(all_cells(spark, root))


def heavy_values(spark, root):
    from veilscan.operators.profile import heavy_values as heavy

    return heavy(all_cells(spark, root))


def approx_distinct_values(spark, root):
    from veilscan.operators.profile import approx_distinct_values as approx

    return approx(all_cells(spark, root), _scan_columns(spark, root))


def value_length_quantiles(spark, root):
    from veilscan.operators.profile import value_length_quantiles as quantiles

    return quantiles(all_cells(spark, root))


def entity_prevalence(spark, root):
    from veilscan.operators.prevalence import entity_prevalence as prevalence

    return prevalence(all_cells(spark, root), rules_in_force(spark, root))


def approx_entity_prevalence(spark, root):
    from veilscan.operators.prevalence import approx_entity_prevalence as approx

    return approx(all_cells(spark, root), rules_in_force(spark, root))


def rule_hit_counts(spark, root):
    from veilscan.operators.prevalence import rule_hit_counts as counts

    return counts(all_cells(spark, root), rules_in_force(spark, root))


# --- where personal data sits ------------------------------------------------

def contact_pii_leaks(spark, root):
    from veilscan.operators.links import contact_pii_leaks as leaks

    return leaks(table(spark, root, "tickets"), table(spark, root, "contacts"))


def subject_mentions(spark, root):
    from veilscan.operators.links import subject_mentions as mentions

    return mentions(all_cells(spark, root), table(spark, root, "contacts"))


def shared_pii_values(spark, root):
    from veilscan.operators.links import shared_pii_values as shared

    return shared(all_cells(spark, root))


def identity_clusters(spark, root):
    from veilscan.operators.links import identity_clusters as clusters

    return clusters(table(spark, root, "contacts"), table(spark, root, "payments"))


def pii_by_day(spark, root):
    from veilscan.operators.tickets import pii_by_day as by_day

    return by_day(table(spark, root, "tickets"), rules_in_force(spark, root))


def pii_by_contact(spark, root):
    from veilscan.operators.tickets import pii_by_contact as by_contact

    return by_contact(table(spark, root, "tickets"), rules_in_force(spark, root))


def pii_inventory(spark, root):
    from veilscan.operators.verdicts import pii_inventory as inventory

    return inventory(full_scan_database(spark, root))


# --- changed copies of the tables ---------------------------------------------

def mask_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Copies of the scanned tables with each personal datum replaced by its type; returns the new cells."""
    from veilscan.plans.copies import mask_tables
    from veilscan.session import job_path, new_run_id

    return mask_tables(scan_targets(spark, root), rules_in_force(spark, root), job_path(spark, "mask", new_run_id()))


def erase_expired_customers(spark: SparkSession, root: str) -> DataFrame:
    """Copies of the scanned tables without the customers whose record was not updated since June 2026."""
    from veilscan.plans.copies import erase_people
    from veilscan.session import job_path, new_run_id

    path = job_path(spark, "erase", new_run_id())
    return erase_people(scan_targets(spark, root), table(spark, root, "contacts"), RETENTION_START, path)


# --- reports -----------------------------------------------------------------

def write_scan_report(spark, root):
    """Scan, write the column verdicts as a report partitioned by db, return it as read back."""
    from veilscan.plans.report import write_report
    from veilscan.session import job_path

    scan = _database_scan(spark, root).run()
    path = job_path(spark, "write_scan_report", scan.run_id, "report")
    write_report(scan.column_verdicts(), path, scan.run_id)
    return write_report(scan.column_verdicts(), path, scan.run_id)


def upsert_column_verdicts(spark, root):
    """Keep the sampled scan's verdicts, then merge a full scan's verdicts into them."""
    from veilscan.plans.report import VerdictTable
    from veilscan.session import job_path, new_run_id

    kept = VerdictTable(spark, job_path(spark, "upsert_column_verdicts", new_run_id(), "verdicts"))
    kept.merge(_database_scan(spark, root).run().column_verdicts())
    kept.merge(_database_scan(spark, root, ScanSettings(sample_rows=None)).run().column_verdicts())
    return kept.read()
