"""Builders for small test tables. All products, venues and amounts are synthetic. Timestamps are naive UTC."""

import itertools
import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline import schemas

START = datetime(2024, 2, 28)
HOUR, DAY = 3600, 86400

_file_numbers = itertools.count()


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def iso_timestamp(seconds: float) -> str:
    return f"{at(seconds):%Y-%m-%dT%H:%M:%S.%f}+00:00"


def tick(tick_id: int, seconds: float | None = 0, **fields) -> dict:
    trade = {
        "source": "north",
        "product_id": "AAA-USD",
        "trade_id": tick_id,
        "price": 100.0,
        "size": 1.0,
    }
    timestamps = {"ts_event": at(seconds), "ts_ingest": at((seconds or 0) + 1)}
    return {
        "tick_id": tick_id,
        "schema_version": "1.0.0",
        **trade,
        "side": "buy",
        **timestamps,
        **fields,
    }


def quote(quote_id: int, seconds: float | None = 0, **fields) -> dict:
    book = {
        "price": 100.0,
        "best_bid": 99.0,
        "best_ask": 101.0,
        "volume_24h": 500.0,
        "sequence_no": quote_id,
    }
    timestamps = {"ts_event": at(seconds), "ts_ingest": at((seconds or 0) + 1)}
    return {
        "quote_id": quote_id,
        "source": "north",
        "product_id": "AAA-USD",
        **book,
        **timestamps,
        **fields,
    }


def normalized_trade(**fields) -> dict:
    header = {
        "schema_version": "1.0.0",
        "source": "north",
        "type": "trade",
        "product_id": "AAA-USD",
        "trade_id": "1",
    }
    return {
        **header,
        "price": "100.5",
        "size": "2",
        "side": "buy",
        "ts_event": iso_timestamp(0),
        "ts_ingest": iso_timestamp(1),
        **fields,
    }


def dead_letter_envelope(original: object, reason: str | None = "bad_side") -> dict:
    return {
        "schema_version": "1.0.0",
        "reason": reason,
        "original": original,
        "ts_ingest": iso_timestamp(2),
    }


def message(
    offset: int, value: dict | str | bytes | None, seconds: float = 0, **fields
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    position = {
        "kafka_topic": schemas.RAW_TOPIC,
        "kafka_partition": 0,
        "kafka_offset": offset,
    }
    content = {
        "kafka_key": b"AAA-USD",
        "kafka_value": payload.encode() if isinstance(payload, str) else payload,
    }
    return {**position, "kafka_timestamp": at(seconds), **content, **fields}


def messages(values: Sequence, first_offset: int = 0, **fields) -> list[dict]:
    return [
        message(offset, value, **fields)
        for offset, value in enumerate(values, first_offset)
    ]


def exchange_trade(**fields) -> dict:
    """Build a raw trade as it appears in an exchange frame."""
    return {
        "trade_id": "7",
        "price": "100.5",
        "size": "2",
        "side": "BUY",
        "time": "2024-02-28T00:00:00Z",
        **fields,
    }


def trade_frame(trades: object, **fields) -> dict:
    return {
        "type": "market_trades",
        "product_id": "AAA-USD",
        "trades": trades,
        **fields,
    }


def frame(frame_id: int, payload: dict | str | None, seconds: float = 5) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"frame_id": frame_id, "received_at": at(seconds), "frame_text": text}


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(schemas.TABLES[table_name], rows))


def create_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows])
    )


def add_file(data_dir: Path, table_name: str, rows: Sequence[dict]) -> Path:
    """Atomically add a Parquet file to the named table in a data directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_number = next(_file_numbers)
    staging_path = table_dir / f"_{file_number}"
    pq.write_table(_to_arrow_table(schemas.TABLES[table_name], rows), staging_path)
    return staging_path.rename(table_dir / f"{file_number}.parquet")


def delete_last_commit(checkpoint: Path | str) -> None:
    """Delete the checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    delete_last_log_entry(Path(checkpoint, "commits"))


def delete_last_log_entry(log_dir: Path) -> None:
    last_batch_id = max(
        int(path.name) for path in log_dir.iterdir() if path.name.isdigit()
    )
    (log_dir / str(last_batch_id)).unlink()


def corrupt_parquet_files(directory: Path) -> None:
    """Corrupt the data pages of every Parquet file in a test directory, leaving the footer statistics intact."""
    files = list(directory.rglob("*.parquet"))
    assert files
    for path in files:
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )


def _to_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
