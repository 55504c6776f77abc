"""Detection by a caller-supplied model, run on the executors over Arrow batches.

The model is built once per Python worker by ``factory()`` and kept in this
module, so later tasks on the same worker reuse it. ``model.predict(texts)``
returns, for each text, a list of ``(entity, score)`` pairs. Failures never
fail the job: a model that cannot be built gives every value the error
``INIT_ERROR: `` and the first 20 characters of the message, and a value the
model fails on gets ``SCAN_ERROR``.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.functions.rules import SCORE_TYPE
from veilscan.operators.cells import CELL_KEY, COLUMN_KEY, MIN_LENGTH, drop_blank

SCAN_ERROR = "SCAN_ERROR"
INIT_ERROR = "INIT_ERROR: "
_MODELS: dict[str, object] = {}


def _model(key: str, factory: Callable[[], object]):
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


def _findings(pairs, rule: str) -> list[dict]:
    best: dict[str, Decimal] = {}
    for entity, score in pairs or ():
        s = Decimal(str(score)).quantize(Decimal("0.0001"))
        if entity not in best or s > best[entity]:
            best[entity] = s
    ordered = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))
    return [{"entity": e, "rule": rule, "score": s} for e, s in ordered]


def detect_with_model(
    cells: DataFrame,
    factory: Callable[[], object],
    rule: str = "model",
    key: str | None = None,
) -> DataFrame:
    """Cells' key with ``findings`` from the model and ``error``; one row per non-blank cell.

    Values under two characters are not sent to the model. The model's
    findings take the rule name ``rule``, one per entity at its best score.
    """
    cache_key = key or f"{getattr(factory, '__module__', '')}.{getattr(factory, '__qualname__', repr(factory))}"
    out_schema = (
        "db string, table_name string, column_name string, row_key bigint, "
        f"findings array<struct<entity:string,rule:string,score:{SCORE_TYPE}>>, error string"
    )

    def run(batches):
        try:
            model = _model(cache_key, factory)
            init_error = None
        except Exception as exc:  # the model could not be built on this worker
            model, init_error = None, INIT_ERROR + str(exc)[:20]
        for pdf in batches:
            values = pdf["value"].tolist()
            findings: list[list] = [[] for _ in values]
            errors: list[str | None] = [None] * len(values)
            idx = [i for i, v in enumerate(values) if len(v) >= MIN_LENGTH]
            if init_error is not None:
                errors = [init_error] * len(values)
            elif idx:
                texts = [values[i] for i in idx]
                try:
                    results = model.predict(texts)
                    for i, r in zip(idx, results):
                        findings[i] = _findings(r, rule)
                except Exception:  # isolate the failing values one by one
                    for i in idx:
                        try:
                            findings[i] = _findings(model.predict([values[i]])[0], rule)
                        except Exception:
                            errors[i] = SCAN_ERROR
            out = pdf[CELL_KEY].copy()
            out["findings"] = findings
            out["error"] = errors
            yield out

    return drop_blank(cells).select(*CELL_KEY, "value").mapInPandas(run, out_schema)


def scan_errors(findings: DataFrame) -> DataFrame:
    """Failed values per (column, error); failures are rows, never job failures."""
    return (
        findings.where(F.col("error").isNotNull())
        .groupBy(*COLUMN_KEY, "error")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def label_with_errors(labelled: DataFrame, model_findings: DataFrame) -> DataFrame:
    """Native labels joined with model results: a failed value is SAFE with its error.

    Both sides must hold each cell once (keyed cells).
    """
    m = model_findings.select(*CELL_KEY, "error")
    return labelled.drop("error").join(m, CELL_KEY, "left").withColumn(
        "label", F.when(F.col("error").isNotNull(), F.lit("SAFE")).otherwise(F.col("label"))
    )

