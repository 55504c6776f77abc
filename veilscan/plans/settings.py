"""Scan settings: JSON with defaults for every missing key."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from decimal import Decimal

from veilscan.functions.rules import DEFAULT_IGNORED, DEFAULT_THRESHOLD


@dataclass(frozen=True)
class ScanSettings:
    """How a database scan runs.

    ``sample_rows`` None scans every value; ``max_parallel_tables`` is the
    number of tables planned and committed together; ``mode`` is
    ``before_top`` (ignored entities dropped before the top finding) or
    ``after_top``.
    """

    database_name: str = "crm"
    sample_rows: int | None = 1000
    max_parallel_tables: int = 5
    threshold: Decimal = DEFAULT_THRESHOLD
    ignored: tuple[str, ...] = DEFAULT_IGNORED
    mode: str = "before_top"
    keyed: bool = True
    custom_patterns: tuple[dict, ...] = field(default_factory=tuple)


def parse_settings(text: str | None) -> ScanSettings:
    """Settings from JSON text; absent keys take their defaults."""
    raw = json.loads(text) if text else {}
    catalog = raw.get("atlas_config") or {}
    scan = raw.get("scan_config") or {}
    base = ScanSettings()
    return ScanSettings(
        database_name=catalog.get("database_name", base.database_name),
        sample_rows=scan.get("sample_rows", base.sample_rows),
        max_parallel_tables=int(scan.get("max_parallel_tables", base.max_parallel_tables)),
        threshold=Decimal(str(scan.get("threshold", base.threshold))),
        ignored=tuple(scan.get("ignored_entities", base.ignored)),
        mode=scan.get("ignore_mode", base.mode),
        keyed=bool(scan.get("keyed", base.keyed)),
        custom_patterns=tuple(raw.get("custom_patterns") or ()),
    )
