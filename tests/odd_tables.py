"""Small test tables covering every edge case that the schemas allow.

All IDs, names and malformed lines here are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)

UNICODE_IDS = ["é", "é", "～", "\U0001f35c"]
EDGE_CASE_IDS = ["", " a", "a ", "A", "a", *UNICODE_IDS, "None", 'q"u,o\nte']
USER_IDS = [*EDGE_CASE_IDS, *(f"{n:02d}u" for n in range(40))]
BUSINESS_IDS = [*EDGE_CASE_IDS, *(f"{n:02d}b" for n in range(10, 60))]
STAR_VALUES = [1.0, 2.0, 3.0, 3.5, 4.0, 5.0] * 8 + [
    0.0,
    6.0,
    -1.0,
    None,
    math.nan,
    math.inf,
]

MALFORMED_LINES = [
    None,
    "",
    " \t\x0b\x0c\r",
    "user_id, business_id, stars",
    "\ufeffuser_id, business_id, stars",
    "user_id,business_id,stars",
    "01u,10b,4,user_id, business_id, stars",
    "01u",
    "01u,11b",
    "01u;11b;4",
    ",11b,4",
    "01u,,4",
    ",,",
    "02u,12b,four",
    "02u,12b,4.",
    "02u,12b,.5",
    "02u,12b,-1",
    "02u,12b,1e0",
    "02u,12b, 4",
    "02u,12b,4\n,x",
    "02u,12b,\u0664",
    '"02u","12b",3',
    "\u00a003u,13b,''2.5''\t",
]

_ID_TYPE = pa.string()
_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_RATING_FIELDS = [
    ("user_id", _ID_TYPE),
    ("business_id", _ID_TYPE),
    ("stars", pa.float64()),
]
_LINE_FIELDS = [
    ("line_no", pa.int64()),
    ("file_name", pa.string()),
    ("line", pa.string()),
]
_JSON_LINE_FIELDS = [("line_no", pa.int64()), ("line", pa.string())]
FEED_FIELDS = [
    ("event_id", pa.int64()),
    *_RATING_FIELDS,
    ("rated_at", _TIMESTAMP_TYPE),
    ("received_at", _TIMESTAMP_TYPE),
]
SCORE_FIELDS = [
    ("score_id", pa.int64()),
    ("scorer", pa.string()),
    *_RATING_FIELDS[:2],
    ("score", pa.float64()),
    ("scored_at", _TIMESTAMP_TYPE),
]


def build(seed=7):
    rng = random.Random(seed)
    rated_pairs = _generate_rated_pairs(rng)
    ratings = [(*pair, rng.choice(STAR_VALUES)) for pair in rated_pairs]
    probe_pairs = [
        *rng.sample(rated_pairs, 30),
        *(_random_pair(rng) for _ in range(150)),
    ]
    probe_pairs += [(user, "dominant") for user in USER_IDS[::2]] + [
        ("busy", "twin03"),
        ("20u", "twin03"),
    ]
    probe_pairs += [("busy", "link03"), ("chain3", "dominant")]
    probes = [
        (*pair, rng.choice(STAR_VALUES)) for pair in probe_pairs + probe_pairs[:10]
    ]
    feed_pairs = [*rng.choices(rated_pairs, k=60), *rng.choices(probe_pairs, k=160)]
    feed_pairs += [
        (user, business)
        for user in ("newcomer", *USER_IDS[:6])
        for business in ("new", "11b")
    ]
    received_at = START_TIME + timedelta(days=4)
    feed = _build_table(
        rng,
        FEED_FIELDS,
        [
            (*pair, rng.choice(STAR_VALUES), _random_timestamp(rng), received_at)
            for pair in feed_pairs
        ],
    )
    return {
        "ratings": _build_table(rng, [("seq", pa.int64()), *_RATING_FIELDS], ratings),
        "probes": _build_table(rng, [("seq", pa.int64()), *_RATING_FIELDS], probes),
        "train_lines": _build_table(
            rng, _LINE_FIELDS, _generate_rating_lines(rng, ratings)
        ),
        "probe_lines": _build_table(
            rng, _LINE_FIELDS, _generate_rating_lines(rng, probes)
        ),
        "business_lines": _build_table(
            rng, _JSON_LINE_FIELDS, _generate_json_lines(rng, "business_id", "stars")
        ),
        "user_lines": _build_table(
            rng,
            _JSON_LINE_FIELDS,
            _generate_json_lines(rng, "user_id", "average_stars"),
        ),
        "rating_feed": pa.concat_tables([feed, feed.slice(0, 40)]),
        "outside_scores": _build_table(
            rng, SCORE_FIELDS, _generate_scores(rng, probe_pairs)
        ),
        "pair_requests": _build_table(
            rng,
            [
                ("request_id", pa.int64()),
                ("business_id_1", _ID_TYPE),
                ("business_id_2", _ID_TYPE),
            ],
            [(_random_pair(rng)[1], _random_pair(rng)[1]) for _ in range(120)]
            + [
                ("10b", "10b"),
                ("10b", "11b"),
                ("11b", "10b"),
                ("twin01", "twin02"),
                (None, None),
            ],
        ),
        "business_vectors": _build_table(
            rng,
            [
                ("seq", pa.int64()),
                ("business_id", _ID_TYPE),
                ("features", pa.list_(pa.float32())),
            ],
            _generate_vectors(rng),
        ),
        "imported_ratings": _build_table(
            rng,
            [("seq", pa.int64()), *_RATING_FIELDS],
            ratings + [("guest", f"b{n % 2000}", 3.0) for n in range(2100)],
        ),
    }


def write(tables, output_dir):
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _build_table(rng, fields, rows):
    """Build a shuffled table with unique, non-contiguous IDs that may be negative or exceed 32 bits."""
    row_ids = rng.sample(range(-(2**33), 2**40), len(rows))
    rows_with_ids = [(row_id, *row) for row_id, row in zip(row_ids, rows)]
    rng.shuffle(rows_with_ids)
    return pa.table(
        [list(column) for column in zip(*rows_with_ids)], schema=pa.schema(fields)
    )


def _random_pair(rng):
    return (
        rng.choice([*USER_IDS, "busy", "stranger", None]),
        rng.choice([*BUSINESS_IDS, "dominant", "link03", "unrated", None]),
    )


def _generate_rated_pairs(rng):
    """Generate pairs with hot keys, exact and near-duplicate businesses, and a similarity chain."""
    pairs = [(user, "dominant") for user in USER_IDS[:40]]
    for start in range(0, len(BUSINESS_IDS), 3):
        shared_raters = rng.sample(USER_IDS, rng.randint(1, 9))
        for business in BUSINESS_IDS[start : start + 3]:
            pairs += [(user, business) for user in shared_raters if rng.random() < 0.8]
    pairs += [("busy", business) for business in BUSINESS_IDS[5:]]
    pairs += [(user, f"twin{n:02d}") for n in range(15) for user in ("busy", "05u")]
    pairs += [(user, "near twin") for user in ("busy", "05u", "20u")]
    pairs += [
        (f"chain{n + offset}", f"link{7 * n % 20:02d}")
        for n in range(20)
        for offset in range(3)
    ]
    return pairs + rng.choices(pairs, k=40) + [_random_pair(rng) for _ in range(40)]


def _random_timestamp(rng):
    return rng.choice(
        [None, *(START_TIME + timedelta(hours=12 * n) for n in range(20))]
    )


def _generate_rating_lines(rng, rows):
    templates = ["{},{},{}"] * 6 + [" {},{},'{}'\r", "{},{},{},extra,fields"]
    lines = [rng.choice(templates).format(*row) for row in rows] + MALFORMED_LINES
    return [(rng.choice(["a.csv", "b.csv"]), line) for line in lines] + [
        ("empty.csv", "")
    ]


def _generate_json_lines(rng, id_field, rating_field):
    values = [1.5, 2.5, 3, 4.0, 4.5, 5e0, None, "4.0", "unrated", True, [4]]
    records = [
        {
            id_field: entity_id,
            rating_field: rng.choice(values),
            "review_count": rng.choice([7, 7.5, "7", None]),
        }
        for entity_id in rng.choices(
            [*USER_IDS, *BUSINESS_IDS, "unrated", "stranger", "link03"], k=200
        )
    ]
    records += [
        {id_field: 12, rating_field: 3},
        {id_field: None},
        {rating_field: 2},
        {id_field: "13b", "more": {rating_field: 1}},
    ]
    lines = [json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records]
    valid_json = json.dumps({id_field: "damaged", rating_field: 1})
    malformed = [
        valid_json[:-1],
        valid_json + " x",
        valid_json + "]",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
    ]
    return [
        (line,)
        for line in [
            *lines,
            *malformed,
            valid_json.replace('"', "'"),
            "null",
            "3",
            "",
            None,
        ]
    ]


def _generate_scores(rng, probe_pairs):
    values = [*(n / 4 for n in range(-6, 40)), None, math.nan, math.inf, -math.inf]
    scorers = ["ash", "ash", "Ash", "", "a/b=\u00e9 1", None]
    rows = [
        (rng.choice(scorers), *rng.choice(probe_pairs), rng.choice(values))
        for _ in range(700)
    ]
    return [
        (*row, _random_timestamp(rng)) for row in [*rows, ("mute", "01u", "10b", None)]
    ]


def _generate_vectors(rng):
    rows = [
        (business, [rng.gauss(0, 1) for _ in range(16)])
        for business in [*BUSINESS_IDS, None]
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [0.0] * 16,
        *([value] + [1.0] * 15 for value in (None, math.nan)),
    ]
    duplicates = [(f"twin{n:02d}", rows[20][1]) for n in range(15)]
    return (
        rows
        + duplicates
        + [(rng.choice(BUSINESS_IDS), vector) for vector in invalid_vectors * 2]
    )
