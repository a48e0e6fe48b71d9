"""Caller-defined aggregates with a map-side combine.

An :class:`Aggregator` is the combine-by-key shape: ``create`` starts a state
from a key's first value, ``add`` folds in another value and ``merge`` joins two
states; ``finish`` turns a state into output fields.

A grouped pandas UDF would ship every row of a key to one task. Instead the
plan runs in two phases, the same way Spark runs its own aggregates:

1. ``mapInArrow`` folds each input partition into one state per key, so at
   most (keys x partitions) small states cross the shuffle, however many rows
   a hot key has.
2. a hash exchange on the keys, then ``mapInArrow`` merges the partial
   states of each key within its partition in one pass.

``merge`` must be associative and commutative, because partial states arrive
in no fixed order. Values reach the functions as plain Python objects
(ints stay exact 64-bit integers; nulls are ``None``).
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Importing the Python-function module registers by-value pickling of this package.
import keyflow.functions.python

_GLOBAL = "_all"
#: Keys whose states one task holds before it passes them on, and rows it returns at a time.
KEYS_HELD, ROWS_A_BATCH = 100_000, 10_000


@dataclass(frozen=True)
class Aggregator:
    """A user aggregate: create/add/merge/finish over tuples of plain values.

    ``state_type`` and ``output_type`` are Spark DDL field lists, such as
    ``"n BIGINT, total BIGINT"``; states and outputs are tuples in that order.
    """

    create: Callable[[Any], tuple]
    add: Callable[[tuple, Any], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], tuple]
    state_type: str
    output_type: str
    # Optional vectorised start: (batch, key names, value name) -> one row per
    # key of the batch with its state columns, equal to folding that key's
    # values with create/add. It spares one Python call per row.
    partial: Callable[[pa.Table, list[str], str], pa.Table] | None = None


def _struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _arrow(schema: StructType) -> pa.Schema:
    return to_arrow_schema(schema)


def aggregate_by_key(df: DataFrame, keys: list[str], value: str, agg: Aggregator) -> DataFrame:
    """One row per distinct key combination: ``keys`` plus the fields of ``agg.finish``.

    Null keys form one group, as in ``groupBy``.
    """
    key_fields = [df.schema[k] for k in keys]
    state_schema = StructType(key_fields + list(_struct(agg.state_type).fields))
    out_schema = StructType(key_fields + list(_struct(agg.output_type).fields))
    n_keys = len(keys)
    partial_arrow = _arrow(state_schema)
    out_arrow = _arrow(out_schema)
    create, add, merge, finish, partial = agg.create, agg.add, agg.merge, agg.finish, agg.partial

    def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for some in itertools.batched(rows, ROWS_A_BATCH):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(zip(*some), schema, strict=True)], schema=schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, tuple] = {}
        for batch in batches:
            if partial is not None:
                part = partial(pa.Table.from_batches([batch]), keys, value)
                cols = [part.column(i).to_pylist() for i in range(part.num_columns)]
                for row in zip(*cols):
                    k, st = row[:n_keys], row[n_keys:]
                    prev = states.get(k)
                    states[k] = st if prev is None else merge(prev, st)
            else:
                key_cols = [batch.column(i).to_pylist() for i in range(n_keys)]
                values = batch.column(n_keys).to_pylist()
                for i, v in enumerate(values):
                    k = tuple(kc[i] for kc in key_cols)
                    s = states.get(k)
                    states[k] = create(v) if s is None else add(s, v)
            if len(states) >= KEYS_HELD:
                yield from batches_of((k + s for k, s in states.items()), partial_arrow)
                states.clear()
        yield from batches_of((k + s for k, s in states.items()), partial_arrow)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key = state = None
        for batch in batches:
            for row in zip(*[batch.column(i).to_pylist() for i in range(batch.num_columns)]):
                k, s = row[:n_keys], row[n_keys:]
                if k == key:
                    state = merge(state, s)
                    continue
                if key is not None:
                    yield key + tuple(finish(state))
                key, state = k, s
        if key is not None:
            yield key + tuple(finish(state))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(finished(batches), out_arrow)

    # Phase 1 folds each partition and passes its states on whenever it holds many keys. In
    # phase 2 the hash exchange brings every state of a key into one partition, where Spark's
    # sort, which can spill, puts them side by side; so only one key's state is held at a time.
    partial_states = df.select(*keys, value).mapInArrow(fold_partition, state_schema)
    return partial_states.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge_partition, out_schema)


def aggregate_all(df: DataFrame, value: str, agg: Aggregator, empty: tuple) -> DataFrame:
    """One row: the fields of ``agg.finish`` over every value of ``df``.

    ``empty`` is the output for input without rows. Partial states number at
    most one per input partition, so the final merge stays small.
    """
    tagged = df.select(F.lit(0).alias(_GLOBAL), F.col(value))
    merged = aggregate_by_key(tagged, [_GLOBAL], value, agg).withColumn("_present", F.lit(True))
    out_fields = [f for f in _struct(agg.output_type).fields]
    anchor = df.sparkSession.range(1).select(F.lit(0).alias(_GLOBAL))
    joined = anchor.join(merged, _GLOBAL, "left")
    return joined.select(*[
        F.when(F.col("_present"), F.col(f.name)).otherwise(F.lit(e).cast(f.dataType)).alias(f.name)
        for f, e in zip(out_fields, empty, strict=True)
    ])


def reducer(merge: Callable[[Any, Any], Any], value_type: str, finish: Callable[[Any], tuple] | None = None,
            output_type: str | None = None) -> Aggregator:
    """An :class:`Aggregator` for a plain reduce ``(V, V) => V``.

    Null values are skipped; a group of nulls only reduces to ``None``.
    """

    def _create(v):
        return (v,)

    def _add(s, v):
        if v is None:
            return s
        if s[0] is None:
            return (v,)
        return (merge(s[0], v),)

    def _merge(a, b):
        return _add(a, b[0])

    def _finish(s):
        return finish(s[0]) if finish else (s[0],)

    return Aggregator(_create, _add, _merge, _finish, f"value {value_type}", output_type or f"value {value_type}")
