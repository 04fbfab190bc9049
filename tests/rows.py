"""Builders for test input rows, with neutral defaults for fields a test does not set."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gavel.sources.schemas import TABLES

START = datetime(2023, 1, 10)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def auction(auction_id: int, start: datetime = START, **changes) -> dict:
    return {
        "auction_id": auction_id,
        "start_time": start,
        "bin_price": 5000,
        "no_jumper_limit": 500,
        "exchangeable": True,
        "one_per_user": False,
        "no_re_entry": False,
        "end_time": start + timedelta(hours=1),
    } | changes


def bid(
    auction_id: int, price: int | str, bid_time: datetime, username: str = "ann"
) -> dict:
    """Build a bid row. An integer `price` is in cents; a string is parsed as decimal dollars."""
    amount = Decimal(price) if isinstance(price, str) else price
    return {
        "auction_id": auction_id,
        "price": amount,
        "bid_time": bid_time,
        "username": username,
    }


def source_auction(auction_id: int | None, start: datetime = START, **changes) -> dict:
    return {
        "id": auction_id,
        "category_id": 1,
        "category_name": "Toys",
        "name": "Kite",
        "buy_it_now_price": Decimal("19.99"),
        "buy_it_now_old_price": Decimal("25"),
        "product_id": 1,
        "one_per_user": False,
        "is_dummy_auction_for_search": False,
        "no_re_entry": False,
        "no_jumper_limit": Decimal("5"),
        "exchangeable": True,
        "start_time": start,
        "auction_end": start + timedelta(hours=1),
    } | changes


def auction_message(
    feed_id: int, auction_id: int | None, seen_time: datetime = START, **changes
) -> dict:
    payload = {
        name: str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in source_auction(auction_id).items()
    }
    return (
        payload | {"feed_id": feed_id, "seen_at": seen_time, "id": auction_id} | changes
    )


def bid_message(
    feed_id: int, *bid_args, delay: timedelta = timedelta(seconds=1)
) -> dict:
    """Build a feed message for `bid(*bid_args)`, received `delay` after the bid was placed."""
    payload = bid(*bid_args)
    return payload | {
        "feed_id": feed_id,
        "received_at": (payload["bid_time"] or START) + delay,
    }


def score(
    auction_id: int, price: int, label: int, value: float | None, **changes
) -> dict:
    return {
        "auction_id": auction_id,
        "price": price,
        "model": "m",
        "split": "val",
        "bid_time": START,
        "label": label,
        "score": value,
        "bin_price": 5000,
        "percent_off": 0,
    } | changes


def add_files(folder: Path, **tables: Iterable[dict]) -> str:
    """Append rows to each named table in `folder` as one Parquet file; return the folder path."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(TABLES[table_name].toNullable())
        )
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, without using Spark."""
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()
