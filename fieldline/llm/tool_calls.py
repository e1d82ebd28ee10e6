"""Tool calls of conversations, linked to their results and written as JSON."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from fieldline.session import shared_dir

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and all characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parsed(text: str | None) -> object:
    """The value of a JSON text. ValueError if there is none that can be written again:
    also for numbers beyond double precision, halves of characters and nesting too deep to follow."""

    def finite(digits: str) -> float:
        if math.isinf(number := float(digits)):
            raise ValueError(digits)
        return number

    def refuse(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(text or "", parse_constant=refuse, parse_float=finite)
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deep") from error
    return value


def faults(value: object, schema: dict, at: str = "$") -> Iterator[str]:
    """Where a value departs from its JSON schema.

    Understands type, enum, minimum, maximum, required, properties,
    additionalProperties (true or false) and items.
    """
    kinds = schema.get("type", [])
    for kind in [kinds] if isinstance(kinds, str) else kinds:
        number = isinstance(value, int | float) and not isinstance(value, bool)
        if number and (kind == "number" or kind == "integer" and value % 1 == 0) or kind in _TYPES and isinstance(value, _TYPES[kind]):
            break
    else:
        if kinds:
            yield f"{at}: type"
            return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{at}: enum"
    if isinstance(value, int | float) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        yield f"{at}: range"
    if isinstance(value, dict):
        fields = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value)
        for name in sorted(value):
            if name in fields:
                yield from faults(value[name], fields[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            yield from faults(item, schema["items"], f"{at}[{i}]")


def _levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level: 0 without needs, else one more than the highest need.

    Calls whose needs never resolve (a circle, or a need that doesn't exist)
    get no level. Each round settles one level of all conversations at once.
    """
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct().checkpoint()
    ready = calls.select("conv_id", "call_id").distinct().join(needs.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "left_anti")
    settled = new = ready.withColumn("level", F.lit(0)).checkpoint()
    level = 0
    while not needs.isEmpty():
        level += 1
        met = new.select("conv_id", F.col("call_id").alias("need"))
        left = needs.join(met, ["conv_id", "need"], "left_anti").select("conv_id", "call_id", "need").checkpoint()
        new = needs.select("conv_id", "call_id").distinct().join(left.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "left_anti")
        new = new.withColumn("level", F.lit(level)).checkpoint()
        if new.isEmpty() and left.count() == needs.count():
            break
        settled, needs = settled.unionByName(new), left
    return settled


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Each call with its result, place and faults, and both as canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text) and needs
    (ids of calls whose results it uses). ``results``: conv_id, call_id and
    output. ``schemas``: the JSON schema of each tool's arguments.

    Returns conv_id, level, turn, call_id, name, status, faults and message.
    Calls of a conversation are in order by (level, turn, call_id): none comes
    before a call it needs. status is the first that holds: ``circular`` (its
    needs never resolve; level is null), ``unknown_tool``, ``invalid`` (the
    arguments aren't JSON that ``parsed`` takes, or break the schema), ``unanswered`` (no result) or
    ``ok``. Rows without conv_id or call_id can't be linked and are left out.
    Repeated calls with one id count once, as the earliest; of repeated
    results the smallest output counts. Results without a call are left out.
    """
    shared_dir(calls.sparkSession)
    one = F.min(F.struct("turn", "name", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))).alias("c")
    calls = calls.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(one).select("conv_id", "call_id", "c.*").checkpoint()
    answers = results.groupBy("conv_id", "call_id").agg(F.min("output").alias("output"), F.lit(True).alias("answered"))
    linked = calls.join(answers, ["conv_id", "call_id"], "left").join(_levels(calls), ["conv_id", "call_id"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                try:
                    arguments = parsed(r["arguments"])
                    found = list(faults(arguments, schemas.get(r["name"], {})))
                except ValueError:
                    arguments, found = None, ["$: not JSON"]
                checks = {"circular": r["level"] is None, "unknown_tool": r["name"] not in schemas, "invalid": bool(found), "unanswered": not r["answered"], "ok": True}
                call = {"id": r["call_id"], "name": r["name"], "arguments": arguments}
                rows.append((next(k for k, v in checks.items() if v), found, canonical({"call": call, "result": r["output"]})))
            kept = ["conv_id", "level", "turn", "call_id", "name"]
            new = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.list_(pa.string()), pa.string()))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), *new], [*kept, "status", "faults", "message"])

    schema = StructType([linked.schema[k] for k in ("conv_id", "level", "turn", "call_id", "name")])
    return linked.mapInArrow(run, schema.add("status", "string").add("faults", ArrayType(StringType())).add("message", "string"))
