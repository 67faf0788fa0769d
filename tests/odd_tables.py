"""Small edge-case tables. All data, including the corrupt lines, is synthetic test data."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.schema import GENRES, TABLE_SCHEMAS

BIG_ID = 2**62 + 1
USER_IDS = [-4, 1, 2, 3, 5, 8, 9, 10, 11, BIG_ID]
MOVIE_IDS = list(range(1, 131))
GUEST, STRANGER, NEWCOMER = 1, 77, 11
START_TIMESTAMP = 1_600_000_000

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}


def _arrow_type(dtype: str) -> pa.DataType:
    return (
        pa.list_(_arrow_type(dtype[6:-1]))
        if dtype.startswith("array<")
        else ARROW_TYPES[dtype]
    )


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of table `name`."""
    schema = pa.schema(
        {column: _arrow_type(dtype) for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a single Parquet file and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_ratings(rng: random.Random) -> list[tuple]:
    """Build ratings with a hot user, a hot timestamp and duplicates spanning both train cutoffs."""

    def sample_ratings(count: int, users: list[int], timestamps) -> list[tuple]:
        stars = [0, 1, 2, 3, 3, 4, 4, 5, 5, 10]
        movies = [*MOVIE_IDS[:60], 500, 501]
        return [
            (
                rng.choice(users),
                rng.choice(movies),
                rng.choice(stars),
                rng.choice(timestamps),
            )
            for _ in range(count)
        ]

    active_users = [GUEST] * 4 + [-4, 2, 3, 5, 8, BIG_ID, STRANGER]
    rows = [
        *sample_ratings(
            250, active_users, range(START_TIMESTAMP, START_TIMESTAMP + 900_000)
        ),
        *sample_ratings(110, active_users, [START_TIMESTAMP + 5]),
        *[(GUEST, 7, 5, START_TIMESTAMP + 1_000_000)] * 220,
        *sample_ratings(
            100,
            [*active_users, NEWCOMER],
            range(START_TIMESTAMP + 1_000_000, START_TIMESTAMP + 1_300_000, 7200),
        ),
        (9, 3, 4, -86_401),
        (2, 4, 1, START_TIMESTAMP + 1_400_000),
        (2, 4, 5, START_TIMESTAMP + 1_400_000),
        (2, 5, None, START_TIMESTAMP),
        (3, 5, 4, None),
        (88, 502, None, None),
        (88, 502, None, None),
    ]
    rng.shuffle(rows)
    return rows


def _make_users() -> list[tuple]:
    profiles = [
        (18, "F", ' nurse, "night" ', "00501"),
        (25, "M", "nurse", "K1A 0B1"),
        (None, None, None, None),
        (0, "", "", ""),
        (999, "f", "café\r\nowner 🎬", "1"),
        (55, "F", "Nurse", "2"),
        (-3, "M", "back\\slash", "3"),
        (35, "M", "never rates", "4"),
        (44, "X", "a|b", "5"),
        (25, "F", "nurse", "6"),
    ]
    return [
        (user_id, *profile) for user_id, profile in zip(USER_IDS, profiles, strict=True)
    ]


def _make_movies(rng: random.Random) -> list[tuple]:
    dates = [
        "01-Jan-1995",
        "4-feb-1972",
        " 29-FEB-2000 ",
        "29-Feb-1900",
        "7/2/1971",
        "31/04/1999",
        "1/13/1999",
        "07-February-1971",
        "7-Feb-71",
        "\t7-Feb-1971",
        "7-Feb-1971\n",
        "1971-02-07",
        "01-Jan-0000",
        "junk",
        "",
        None,
    ]
    genre_flags = [[0] * 19, [1] * 19, [1] + [0] * 18, [2, -1] + [0] * 17]
    genre_flags += [[int(rng.random() < 0.15) for _ in GENRES] for _ in MOVIE_IDS[4:]]
    titles = [None, "", "Twice", "Twice", 'Ça, "va"']
    return [
        (movie_id, titles[movie_id % 5], dates[movie_id % len(dates)], None, "", *flags)
        for movie_id, flags in zip(MOVIE_IDS, genre_flags)
    ]


def _make_feed_lines() -> list[tuple]:
    flags = "|0" * 18
    lines_by_feed = {
        "ratings": [
            "1\t2\t4\t1700000000",
            "1\t2\t4\t1700000000",
            "+1\t-0\t010\t5\r",
            "1\t600\t\t",
            "5\t601\t5\t7",
            "\t2\t4\t5",
            "1\t2\t4.5\t5",
            "1\t2\t 4\t5",
            "1\t2\t4\t5\x85",
            "1\t2\t4",
            "1\t2\t4\t5\t",
            "1\t2\t2147483648\t5",
            "9223372036854775808\t2\t4\t5",
            "1\t2\t-\t5",
            "9223372036854775807\t2\t4\t5",
            "1\t2\t²\t5",
            "",
            "\r",
            None,
        ],
        "users": [
            "1|26|M|nurse|K1A",
            "1|25|M|nurse|other zip\r",
            "2||||",
            "3|0|||",
            "200|30|F|x|1",
            '200|31|F| "café" |007',
            "201||||",
            "|1|M|a|b",
            "8|n/a|M|a|b",
            "8|1|M|a",
            None,
        ],
        "movies": [
            f'900|"Ça" va |1-Jan-1990|||1{flags}',
            f"900|||||{flags}\r",
            f"901|a||||x{flags}",
            f"902|a|b|||||{flags}",
            f"|a||||1{flags}",
            "",
        ],
        "Ratings": ["1\t2\t3\t4"],
    }
    feed_lines = [
        (feed, line) for feed, lines in lines_by_feed.items() for line in lines
    ]
    return [
        (line_id, feed, None if line is None else line.encode("latin-1"))
        for line_id, (feed, line) in enumerate(feed_lines)
    ]


def _make_example_files() -> list[tuple]:
    header = "user_id,movie_id,age,gender,occupation,genres,timestamp,label"
    csv_body = "\n".join(f"{n},1,20,M,job {n},War,{n},1" for n in range(101))
    files = [
        ("train", f"{header}\n{csv_body}"),
        (
            "train",
            f"\r\n{header},share,note\r\n1,2,,F, é ,A|B,150,0,0.5,\r\n\r\nragged\r\n",
        ),
        ("train", f"share,{header}\n-3,99999999999999999999,2,3,F,x,War,150,1\n"),
        ("train", f"{header},unused\n"),
        ("train", None),
        ("val", ""),
        (
            "val",
            f"{header}\n1,x,4.5,f,,War,149,\n1,x,4.5,f,,War,149,\n{header}\n1,2,3,F,x,War,150,1",
        ),
        ("val", "label,device,share,timestamp\n1,tv,1.,300"),
        ("test", "timestamp,age\n300,2147483648\n 5,+7\n"),
        ("", f"{header}\n1,2,3,Z,x,War,1,1"),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _make_metric_reports() -> list[tuple]:
    def make_report(ndcg, recall=0.5):
        return json.dumps(
            {"ndcg@10": ndcg, "recall@100": recall, "split": "test"}, indent=2
        )

    reports_by_version = {
        "V10": make_report(0.2),
        "v10": make_report(0.2),
        "v11": make_report(0.9, -1),
        "v12": make_report("0.9"),
        "v13": make_report(0.9, None),
        "v14": make_report(0.9)[:-3],
        "v15": make_report(0.9) + " {}",
        "v16": None,
        "v17": f"[{make_report(0.9)}]",
        "v18": make_report(True),
        "v19": make_report(0.9) + ",1]",
        "v9": make_report(1),
        "é": make_report(3e-1),
    }
    edge_case_metrics = {
        "a@b@007": 1e-7,
        "x@1234567890": 2,
        "@5": None,
        "a.b/c": 10**30,
        "": 1,
        "split": 4,
    }
    rows = [
        *(
            ("main", version, "end_to_end", text)
            for version, text in reports_by_version.items()
        ),
        ("Main", "1", "end_to_end", make_report(-0.1)),
        ("Main", "2", "end_to_end", make_report(0, 0)),
        (
            "main",
            "v9",
            "ranker",
            json.dumps(edge_case_metrics | {"nested": {"k": 1}, "list": [1]}),
        ),
        ("main", "v9", "retrieval", " {} "),
    ]
    return [(report_id, *row) for report_id, row in enumerate(rows)]


def _make_trees(rng: random.Random) -> list[tuple]:
    """Build trees of varying size, with unordered nodes and thresholds equal to feature values."""

    def sample_leaf_values(count: int) -> list[float]:
        return [rng.randrange(-8, 9) / 64 for _ in range(count)]

    exact_thresholds = {0: 0.5, 1: 40.0, 3: 20.0, 7: 4.0, 10: 1972.0, 11: 12.0, 12: 3.0}
    inexact_thresholds = {
        2: 3.71,
        4: 0.51,
        5: 8.1,
        6: 3.71,
        8: 0.51,
        9: 1.7,
        13: 0.11,
        14: 0.171,
    }
    stumps = [
        (
            [f],
            [(exact_thresholds | inexact_thresholds).get(f, 0.0)],
            [-1],
            [-2],
            sample_leaf_values(2),
        )
        for f in range(130)
    ]
    deeper_trees = [
        (
            [f, 1, f + 1],
            [0.25, 9.0, 0.125],
            [2, -4, 1],
            [-1, -2, -3],
            sample_leaf_values(4),
        )
        for f in range(130, 162, 2)
    ]
    trees = rng.sample(stumps + deeper_trees, len(stumps + deeper_trees))
    return [(3 * index, *tree) for index, tree in enumerate(trees)][::-1]


def build() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)

    def make_matrix(num_rows: int, num_cols: int = 32) -> list[list[float]]:
        return [
            [rng.randrange(-4, 5) / 16 for _ in range(num_cols)]
            for _ in range(num_rows)
        ]

    def make_vectors(ids: list[int]) -> list[tuple]:
        values = make_matrix(len(ids))
        values[2], values[3], values[4] = (
            [0.0] * 32,
            values[0],
            [2 * x for x in values[0]],
        )
        return list(zip(ids, values))[::-1]

    genres = list(GENRES[:0:-2])
    return {
        "ratings": _make_ratings(rng),
        "users": _make_users(),
        "movies": _make_movies(rng),
        "feed_lines": _make_feed_lines(),
        "example_files": _make_example_files(),
        "metric_reports": _make_metric_reports(),
        "user_vectors": make_vectors(
            [user_id for user_id in USER_IDS if user_id != 8] + [STRANGER]
        ),
        "movie_vectors": make_vectors(
            [movie_id for movie_id in MOVIE_IDS if movie_id != 9] + [500]
        ),
        "user_weights": make_vectors([*USER_IDS[:6], STRANGER]),
        "movie_weights": make_vectors([*MOVIE_IDS[5:], 501]),
        "ranker_trees": _make_trees(rng),
        "tower_layers": [
            ("age_cuts", [], [[18.0, 25.0, 25.0, 44.5, 55.0]]),
            ("age", [], make_matrix(7, 8)),
            ("gender", ["M", "F", ""], make_matrix(4, 4)),
            ("occupation", ["nurse", "a|b"], make_matrix(3, 12)),
            ("genre", genres, make_matrix(len(genres) + 1, 12)),
            ("user_dense", [], make_matrix(56)),
            ("movie_dense", [], make_matrix(44)),
            *((name, [], make_matrix(1)) for name in ("user_unseen", "movie_unseen")),
            *((name, [], make_matrix(1)) for name in ("user_bias", "movie_bias")),
        ],
    }
