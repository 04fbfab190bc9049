"""Edge-case rows with boundary or unexpected values that still satisfy the table constraints.

All names, amounts and malformed strings here are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from gavel.operators.blocks import BLOCK_SIZE
from gavel.sources.schemas import TABLES
from tests.rows import (
    add_files,
    at,
    auction,
    auction_message,
    bid,
    bid_message,
    read_rows,
    score,
    source_auction,
)

# Usernames that differ only in case, trailing space or Unicode normalization, plus an empty one.
NAMES = ["ann", "Ann", "ann ", "zoë", "zoë", "", "～", "\U0001f600"]
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)
TICK = timedelta(microseconds=1)

MALFORMED_TEXTS = {
    "category_id": ["", " 1", "1\n", "+1", "1.0", "١", "9223372036854775808", None],
    "percent_off": ["50%", "2147483648"],
    "buy_it_now_price": ["$19.99", "1.", ".5", "1e2", "0.1234567", "123456789012345"],
    "exchangeable": ["TRUE", "1", "true "],
    "auction_end": [
        "2023-02-30 10:00:00",
        "2023-02-01T10:00:00",
        "2023-02-01",
        "2023-02-01 24:00:00",
        "2023-02-01 10:00:60",
        "2023-02-01 10:00:00.1234567",
        "2023-02-01 10:00:00Z",
    ],
    "name": [None],
}
UNUSUAL_TEXTS = {
    "category_id": "-9223372036854775808",
    "product_id": "000000000000000000000007",
    "percent_off": "-0",
    "buy_it_now_old_price": "-99999999999999.999999",
    "name": ' a "kite",\nred ',
    "category_name": "",
    "auction_end": f"{DST_GAP_TIME}.5",
}


def write_edge_case_tables(base_dir: str, output_dir: Path) -> str:
    """Write each table as two files: the rows from `base_dir` and the edge-case rows."""
    add_files(output_dir, **{name: read_rows(base_dir, name) for name in TABLES})
    feeds = {"auction_feed": _auction_feed_rows(), "bid_feed": _bid_feed_rows()}
    return add_files(
        output_dir,
        **_snapshot_rows(),
        **_source_rows(),
        **feeds,
        bid_scores=_score_rows(),
    )


def _snapshot_rows() -> dict[str, list[dict]]:
    rng = random.Random(1)
    num_bids = 2 * BLOCK_SIZE + 5
    # The "rare" bidder skips a whole price block; a third of the bids share the same timestamp.
    long_auction_bids = [
        bid(
            1,
            price,
            at(seconds=7.3 * price + rng.uniform(-9, 9)) if price % 3 else at(hours=2),
            "rare" if price in (3, num_bids - 1) else rng.choice(NAMES),
        )
        for price in range(1, num_bids + 1)
    ]
    boundary_times = [
        at(),
        at(minutes=30) - TICK,
        at(minutes=30),
        at(hours=1),
        at(minutes=90) + TICK,
    ]
    boundary_times += [
        at(days=4) - TICK,
        at(days=4),
        at(days=4, minutes=30),
        at(days=9),
    ]
    dst_times = [DST_GAP_TIME + timedelta(minutes=40 * step) for step in (-1, 0, 1)]
    return {
        "auctions": [
            auction(1, end_time=at(days=12), percent_off=150),
            auction(2, end_time=at(days=9), bin_price=0),
            auction(3, no_re_entry=True),
            auction(4, end_time=at()),
            auction(-5, DST_GAP_TIME, is_bindolence=True),
            auction(6),
            auction(7, end_time=None),
            auction(8, end_time=at(hours=2)),
        ],
        "bids": [
            *long_auction_bids,
            *(
                bid(2, price, bid_time, "edge")
                for price, bid_time in enumerate(boundary_times, 1)
            ),
            # In auctions 3 and 4, the bid count equals the maximum price despite missing prices.
            *(
                bid(3, price, at(seconds=price % 7))
                for price in (-3 * BLOCK_SIZE, -1, 0, 1, 5)
            ),
            *(bid(4, price, at(seconds=-price), "Ann") for price in (0, 2)),
            *(bid(-5, price, bid_time) for price, bid_time in enumerate(dst_times, 1)),
            *(bid(6, price, at(seconds=1)) for price in (0, 3, BLOCK_SIZE - 1, 10**12)),
            bid(7, 1, at(hours=1)),
            bid(99, 1, datetime(1969, 12, 31, 23, 45)),
        ],
    }


def _source_rows() -> dict[str, list[dict]]:
    cutoff = datetime(2023, 1, 1, 7)
    return {
        "source_auctions": [
            source_auction(
                1, buy_it_now_price=Decimal("0.125"), no_jumper_limit=Decimal("0.135")
            ),
            source_auction(2, no_jumper_limit=Decimal("-0.000001"), category_name="～"),
            source_auction(
                20, at(hours=1), category_name="\U0001f600", recorded_full=True
            ),
            # This auction ends before it starts, but later than any other sale of its product.
            source_auction(21, at(days=1), auction_end=at(hours=5), category_id=2),
            source_auction(
                22, at(days=1), auction_end=at(), product_id=2, category_id=2
            ),
            source_auction(23, DST_GAP_TIME, auction_end=None),
        ],
        "source_bids": [
            bid(1, "0.015", cutoff + TICK, "ann "),
            bid(1, "0.02", at(), "ann"),
            bid(1, "0.025", at(), "Ann"),
            bid(1, "0.03", cutoff),
            bid(1, "-0.001", at()),
            *(bid(auction_id, "0.01", at()) for auction_id in (2, 20, 21, 22, 98)),
            bid(23, "0", DST_GAP_TIME, ""),
        ],
    }


def _auction_feed_rows() -> list[dict]:
    invalid_fields = [
        {name: text} for name, texts in MALFORMED_TEXTS.items() for text in texts
    ]
    return [
        auction_message(1, 1, at(hours=2), auction_end="2023-01-10 01:59:00"),
        auction_message(2, 1, at(hours=2), auction_end=None),
        auction_message(3, 1, at(hours=1), name="stale"),
        *[auction_message(4, 30, **UNUSUAL_TEXTS)] * 2,
        *(auction_message(feed_id, None) for feed_id in (5, 6)),
        *(
            auction_message(10 + n, 1, at(hours=3), **field)
            for n, field in enumerate(invalid_fields)
        ),
    ]


def _bid_feed_rows() -> list[dict]:
    hour = timedelta(hours=1)
    block_boundary = Decimal(BLOCK_SIZE) / 100
    boundary_prices = [
        block_boundary + Decimal(cents) / 100 for cents in (-2, -1, 0, 1, 3)
    ]
    return [
        bid_message(1, 1, "0.011", at(seconds=5), "ann", delay=hour),
        bid_message(2, 1, "0.01", at(days=1), "Ann"),
        *[bid_message(3, 1, "0.01", at(days=1), "ann ")] * 2,
        bid_message(4, 1, "0.025", at(seconds=2), "", delay=hour + TICK),
        bid_message(5, 1, "0.02", at(seconds=3), "ann", delay=-hour),
        bid_message(6, 1, "0.005", at()),
        bid_message(7, 1, "-0.001", at()),
        bid_message(8, 2, "0.01", datetime(2023, 1, 1, 7)),
        bid_message(9, 2, "0.01", DST_GAP_TIME),
        bid_message(10, 30, "0.01", at()),
        bid_message(11, 97, None, at()),
        bid_message(12, None, "0.04", at()),
        bid_message(13, 1, "0.04", None),
        bid_message(14, 1, "0.04", at(), None),
        *(
            bid_message(20 + n, 1, str(price), at(minutes=n), NAMES[n % 2])
            for n, price in enumerate(boundary_prices)
        ),
    ]


def _score_rows() -> list[dict]:
    rng = random.Random(2)
    csv_unsafe_name = ' a,"b"\n'
    values = [None, float("nan"), -0.1, 1.1, float("inf"), -0.0, 1e-300]
    values += [percent / 100 for percent in range(101)]
    return [
        *(
            score(
                auction_id,
                n,
                rng.choice([0, 0, 1, 2, -1]),
                value,
                model=model,
                split=split,
            )
            for model in (csv_unsafe_name, "Unweighted", "unweighted")
            for auction_id, split in enumerate(("val", "test", "VAL"))
            for n, value in enumerate(rng.sample(values, len(values)))
        ),
        score(1, 1, 1, 0.9, model="no validation", split="test", percent_off=150),
        score(0, 1, 0, 0.9, model="", bid_time=DST_GAP_TIME),
        score(1, 1, 0, 0.2, model="", split="test", bin_price=20_000),
        score(0, 1, 1, 1.0, model="no test", percent_off=-10),
        score(0, 1, 1, None, model="no scores"),
    ]
