"""User functions, for logic no built-in expression covers. All are Arrow-batched (pandas)
rather than row-at-a-time, and each keeps Spark in charge of partitioning and shuffles."""

from __future__ import annotations

import asyncio
import contextlib
import inspect
import itertools
import threading
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, fn: Callable[[pd.Series], pd.Series], return_type: str, col: str, out: str) -> DataFrame:
    """Apply a vectorised Python function to one column (a scalar pandas UDF)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(F.col(col)))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row; ``fn`` maps a batch of rows to its outputs."""
    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return df.mapInPandas(_run, schema)


async def _ask(resolve: Callable, client: object, key: str):
    """Await an asynchronous ``resolve``, or run a blocking one in a thread of its own, which is left behind if the call is given up."""
    if inspect.iscoroutinefunction(resolve):
        return await resolve(client, key)
    loop = asyncio.get_running_loop()
    answer = loop.create_future()

    def settle(value, error):
        if not answer.done():
            answer.set_exception(error) if error else answer.set_result(value)

    def work():
        value = error = None
        try:
            value = resolve(client, key)
        except Exception as e:
            error = e
        with contextlib.suppress(RuntimeError):  # the task has ended and closed the loop
            loop.call_soon_threadsafe(settle, value, error)

    threading.Thread(target=work, daemon=True).start()
    return await answer


#: Keys that a partition sends before it hands on their answers. Only at their end does it wait for calls without others to make meanwhile.
KEYS_PER_RUN = 100_000


def lookup_with_client(df: DataFrame, key: str, open_client: Callable[[], object],
                       resolve: Callable[[object, str], object], value_schema: str,
                       max_workers: int = 20, timeout_s: float = 1.0, outcome: str | None = None,
                       close_client: Callable[[object], None] | None = None) -> DataFrame:
    """Enrich rows from an external service with one client per partition.

    Only the distinct keys are sent, ``max_workers`` at once, and the answers are joined back to the rows: the service sees each key
    once per run, not once per row. ``resolve`` may be an ``async`` function or a blocking one. A call without an answer after
    ``timeout_s`` is cancelled and gives nulls, as a failed one does, and the task goes on even if the call never returns. ``outcome`` names a column
    that tells 'answered', 'timeout' and 'failed' apart; it is null for null keys. ``close_client`` is called when a partition is done."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    value_cols = [c.strip().split(" ")[0] for c in value_schema.split(",")]
    result = "__outcome" if outcome is None else outcome

    async def _resolve_all(client: object, wanted: list[str]) -> list[tuple]:
        rows, left = [], iter(wanted)

        async def work() -> None:
            for k in left:  # the workers share what is left, so a call that hangs holds up only its own worker
                try:
                    async with asyncio.timeout(timeout_s):
                        value, said = await _ask(resolve, client, k), "answered"
                except TimeoutError:
                    value, said = None, "timeout"
                except Exception:
                    value, said = None, "failed"
                values = value if isinstance(value, (tuple, list)) else (value,)
                rows.append((k, *([None] * len(value_cols) if value is None else values), said))
                await asyncio.sleep(0)  # answers that came at once must not keep the other workers from theirs

        await asyncio.gather(*(work() for _ in range(min(max_workers, len(wanted)))))
        return rows

    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = open_client()
        sent = itertools.chain.from_iterable(b[key].tolist() for b in batches)
        try:
            with asyncio.Runner() as runner:
                while wanted := list(itertools.islice(sent, KEYS_PER_RUN)):
                    yield pd.DataFrame(runner.run(_resolve_all(client, wanted)), columns=[key, *value_cols, result])
        finally:
            if close_client:
                close_client(client)

    resolved = keys.mapInPandas(_run, f"{key} string, {value_schema}, {result} string")
    return df.join(resolved if outcome else resolved.drop(result), key, "left")


class Accumulator:
    """A user aggregate in four steps: ``create`` a state, ``add`` a batch of values to it,
    ``merge`` states, ``finish`` to the result. States are rows of ``state_schema``."""

    state_schema: str = ""
    result_type: str = "double"

    def create(self) -> dict:
        raise NotImplementedError

    def add(self, state: dict, values: pd.Series | pd.DataFrame) -> dict:
        raise NotImplementedError

    def merge(self, a: dict, b: dict) -> dict:
        raise NotImplementedError

    def finish(self, state: dict):
        raise NotImplementedError


class MeanAccumulator(Accumulator):
    """Mean of non-null values: state (sum, count)."""

    state_schema = "s double, n long"

    def create(self):
        return {"s": 0.0, "n": 0}

    def add(self, state, values):
        v = values.dropna()
        return {"s": state["s"] + float(v.sum()), "n": state["n"] + int(v.count())}

    def merge(self, a, b):
        return {"s": a["s"] + b["s"], "n": a["n"] + b["n"]}

    def finish(self, state):
        return state["s"] / state["n"] if state["n"] else None


class WeightedMeanAccumulator(Accumulator):
    """Mean of the first value column weighted by the second, with the total weight."""

    state_schema = "s double, w double"
    result_type = "struct<mean: double, weight: double>"

    def create(self):
        return {"s": 0.0, "w": 0.0}

    def add(self, state, values):
        v = values.dropna()
        x, w = v.iloc[:, 0], v.iloc[:, 1]
        return {"s": state["s"] + float((x * w).sum()), "w": state["w"] + float(w.sum())}

    def merge(self, a, b):
        return {"s": a["s"] + b["s"], "w": a["w"] + b["w"]}

    def finish(self, state):
        return {"mean": state["s"] / state["w"] if state["w"] else None, "weight": state["w"]}


def aggregate_custom(df: DataFrame, keys: Sequence[str], value: str | list[str], acc: Accumulator, out: str) -> DataFrame:
    """User aggregate of one column, or of several that ``add`` gets as a frame. Two phases: partial states per key inside each partition
    (``mapInPandas``), shuffled by key, merged and finished per key (``applyInPandas``).
    Like a built-in aggregate, a hot key is reduced map-side before the shuffle."""
    keys = list(keys)
    key_schema = df.select(*keys).schema
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_schema.fields)
    partial_schema = f"{key_ddl}, {acc.state_schema}"
    state_cols = [c.strip().split(" ")[0] for c in acc.state_schema.split(",")]

    def _partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for b in batches:
            for k, g in b.groupby(keys, dropna=False, sort=False):
                k = k if isinstance(k, tuple) else (k,)
                states[k] = acc.add(states.get(k, acc.create()), g[value])
        rows = [(*k, *[s[c] for c in state_cols]) for k, s in states.items()]
        yield pd.DataFrame(rows, columns=[*keys, *state_cols])

    def _final(g: pd.DataFrame) -> pd.DataFrame:
        state = acc.create()
        for rec in g[state_cols].to_dict("records"):
            state = acc.merge(state, rec)
        return pd.DataFrame([[*g.iloc[0][keys].tolist(), acc.finish(state)]], columns=[*keys, out])

    values = [value] if isinstance(value, str) else value
    partials = df.select(*keys, *values).mapInPandas(_partial, partial_schema)
    return partials.groupBy(*keys).applyInPandas(_final, f"{key_ddl}, {out} {acc.result_type}")


def process_window(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int,
                   fn: Callable[[pd.DataFrame, int, int], pd.DataFrame], schema: str) -> DataFrame:
    """A function that sees all rows of one (key, window) group together with the window
    bounds. Each group is one pandas frame in one task, so use it only where a window's
    rows per key are bounded; ``aggregate_custom`` is the scalable form."""
    start = (F.floor(F.col(time_ms) / size_ms) * size_ms).cast("bigint")
    w = df.withColumn("__start", start)

    def _apply(g: pd.DataFrame) -> pd.DataFrame:
        s = int(g["__start"].iloc[0])
        return fn(g.drop(columns=["__start"]), s, s + size_ms)
    return w.groupBy(*keys, "__start").applyInPandas(_apply, schema)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition (which partition holds how much of the data)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
