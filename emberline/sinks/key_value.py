"""Set the fields of a hash in a key-value store such as Redis."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame


class HashClient(Protocol):
    """The subset of the Redis client interface used by this sink."""

    def hset(self, name: str, *, mapping: Mapping[str, str]) -> object: ...

    def close(self) -> None: ...


def redis_connector(url: str) -> Callable[[], HashClient]:
    """Return a client factory to call on executors, which must have `redis` installed."""

    def connect() -> HashClient:
        import redis

        return redis.Redis.from_url(url)

    return connect


def set_hash_fields(
    df: DataFrame, hash_name: str, connect: Callable[[], HashClient]
) -> None:
    """Write `hash_field` and `hash_value`, with one connection per task and one command per batch.

    `hash_field` must be unique, since write order across tasks is nondeterministic.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as client:
            for batch in batches:
                fields, values = (column.to_pylist() for column in batch.columns)
                client.hset(hash_name, mapping=dict(zip(fields, values)))
        return iter(())

    pairs_df = df.select("hash_field", "hash_value")
    pairs_df.mapInArrow(write_partition, pairs_df.schema).write.format("noop").mode(
        "append"
    ).save()
