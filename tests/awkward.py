"""Small edge-case tables with dirty data and skewed keys. All rows, including malformed text, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np

MAX_INT64 = 2**63 - 1
HUB_USER = 7
CHAIN_USERS = list(range(1_000, 1_030))
USERS = [
    -MAX_INT64 - 1,
    -5,
    0,
    HUB_USER,
    *range(10, 40),
    2**33,
    2**53 + 1,
    *CHAIN_USERS,
    5_000,
    5_001,
    MAX_INT64,
]

LOCATIONS = [
    "7",
    "007",
    "1e3",
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "café",
    "café",
    "",
    "NaN",
    "#x",
]
LOCATIONS += ["\U0001f5fa", "～", "null", "tab\tinside", '"', "x" * 5_000]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2021-02-30T10:00:00Z",
    "2021-03-01T24:00:00Z",
    "2021-03-01T10:00:60Z",
    "2021-03-01T1",
]
INVALID_TIMESTAMPS += [
    "2021-3-1T10:00:00Z",
    " 2021-03-01T10:00:00Z",
    "2021-03-01 10:00:00Z",
    "2021-03-01T10:00:00+01:00",
]

VALID_BODY = {"items": [4, 9, 0], "timestamps": [0, 3, 3], "seq_len": 2, "user": 17}
INVALID_BODIES = [
    *[
        None,
        "",
        "null",
        "[]",
        "17",
        json.dumps([VALID_BODY]),
        json.dumps(VALID_BODY)[:-1],
        str(VALID_BODY),
    ],
    *[json.dumps(VALID_BODY) + suffix for suffix in (" x", "}", ",", "]", "{}", ",1]")],
    *[
        json.dumps({key: value for key, value in VALID_BODY.items() if key != omitted})
        for omitted in VALID_BODY
    ],
    *[
        json.dumps(VALID_BODY | {"user": user})
        for user in (None, "17", 1.5, True, 2**63)
    ],
    *[
        json.dumps(VALID_BODY | {"seq_len": length})
        for length in (0, -1, 4, "2", 2.0, 2**40)
    ],
    *[
        json.dumps(VALID_BODY | {"items": [4, 9, cell]})
        for cell in (225, -1, None, "1", 1.0, [1], 2**40)
    ],
    *[
        json.dumps(VALID_BODY | {"timestamps": bins})
        for bins in ([0, 3], [0, 3, None], [0, 3, 0.5], 3)
    ],
]


def _make_checkins(rng: random.Random) -> list[tuple]:
    def random_ts() -> str:
        timestamp = datetime(2022, 5, 1) + timedelta(
            days=rng.randrange(120), hours=rng.choice([0, 11, 23])
        )
        return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")

    def random_coords() -> tuple[float, float]:
        if rng.random() < 0.35:
            return 48.5, 11.25
        return rng.choice([rng.uniform(-95, 95), 0.0, -0.0, 1e-7]), rng.uniform(
            -180, 180
        )

    rows = [
        (
            rng.choice(USERS[:30] + [HUB_USER] * 15),
            random_ts(),
            *random_coords(),
            rng.choice(LOCATIONS),
        )
        for _ in range(420)
    ]
    rows += [rows[0]] * 40 + [(MAX_INT64, "1969-12-31T23:59:59Z", 1.0, 2.0, "old")] * 4
    rows += [
        (38, "2022-06-30T23:59:59Z", 1.0, 2.0, "a"),
        (38, "2022-07-01T00:00:00Z", 99.0, 200.0, "a"),
    ]
    rows += [(11, invalid_ts, 1.0, 2.0, "a") for invalid_ts in INVALID_TIMESTAMPS]
    rows += [
        (12, random_ts(), invalid_lat, 2.0, "a")
        for invalid_lat in (None, math.nan, math.inf, -math.inf)
    ]
    return rows + [
        (None, random_ts(), 1.0, 2.0, "a"),
        (39, random_ts(), 1.0, math.nan, None),
        (None,) * 5,
    ]


def _make_friendships(rng: random.Random) -> list[tuple]:
    cluster_users = USERS[:36]
    chain = rng.sample(CHAIN_USERS, len(CHAIN_USERS))
    rows = [(HUB_USER, user) for user in cluster_users] + [
        tuple(rng.sample(cluster_users, 2)) for _ in range(45)
    ]
    rows += [
        *zip(chain, chain[1:]),
        (MAX_INT64, MAX_INT64),
        (5_001, 5_001),
        (5_000, 999),
        (999, HUB_USER),
    ]
    return (
        rows
        + [row[::-1] for row in rows[::2]]
        + rows[:9]
        + [(None, HUB_USER), (HUB_USER, None), (None, None)]
    )


def _make_sequences(rng: random.Random) -> list[tuple]:
    lengths = [1, 2, 3, 700, 4, 5, 6, 30, 31, 100, 101, 129] + [
        rng.randrange(4, 60) for _ in USERS
    ]
    rows = []
    for user, length in zip(USERS, lengths):
        candidate_cells = [0, 224, *rng.sample(range(225), 3)]
        gaps = [
            rng.choice([0, 1, 5 * 3600, 5 * 3600 + 1, 388 * 3600, 10**7])
            for _ in range(length)
        ]
        rows.append(
            (
                user,
                rng.choices(candidate_cells, k=length),
                (1_600_000_000 + np.cumsum(gaps)).tolist(),
            )
        )
    rows[-1] = (MAX_INT64, *rows[-2][1:])
    return rows


def _make_requests(rng: random.Random) -> list[tuple]:
    def make_valid_body(user: int) -> str:
        cells = rng.choices(range(225), k=rng.choice([1, 3, 150]))
        fields = {
            "items": cells,
            "timestamps": [2**40] * len(cells),
            "seq_len": rng.randint(1, len(cells)),
        }
        return json.dumps(
            fields | {"user": user, "extra": {"user": "]"}},
            indent=rng.choice([None, 1]),
        )

    bodies = [
        make_valid_body(rng.choice([HUB_USER, HUB_USER, -5, 0, 12, MAX_INT64]))
        for _ in range(40)
    ] + INVALID_BODIES
    bodies += [
        f" \n{json.dumps(VALID_BODY)}\r\n",
        json.dumps(VALID_BODY | {"unreadable": "x", "User": 1}),
    ]
    start = datetime(2023, 1, 1, tzinfo=UTC)
    rows = [
        (2**32 + i, start + timedelta(hours=rng.randrange(4)), body)
        for i, body in enumerate(bodies)
    ]
    return rows + rows[::3]


def _make_views(rng: np.random.Generator) -> list[tuple]:
    vectors = rng.normal(size=(60, 128)).round(1) + 3
    vectors[[3, 58]], vectors[[5, 9, 14]], vectors[20] = 0, vectors[1], 2 * vectors[1]
    batches = (
        [(0, 0)] * 33 + [(0, 2**40)] * 3 + [(1, 0)] * 21 + [(1, 5), (1, 6), (1, -1)]
    )
    ids = rng.permutation(60).tolist()
    return [
        (ids[i], *batch, [*USERS[:9], 77][i // 3 % 10], vectors[i].tolist())
        for i, batch in enumerate(batches)
    ]


def _make_scores(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (
            experiment,
            try_no,
            epoch_no,
            i // 5,
            USERS[i % 9],
            int(rng.integers(225)),
            rng.normal(size=225).round(),
        )
        for experiment in ("b", "a/1 é", "B")
        for try_no, epoch_no in ((0, 0), (0, 2), (10, 1), (2, 0))
        for i in range(12)
    ]
    zero_scores = [0.0] * 225
    keys = ("b", 0, 2, 9, 424_242)
    rows += [(*keys, cell, zero_scores) for cell in (0, 0, 3, 224, 225, -1, None)]
    rows += [
        (*keys, 1, [value, *zero_scores[1:]])
        for value in (-0.0, 3e38, -3e38, math.nan, math.inf, -math.inf)
    ]
    rows += [
        (name, 0, 0, 0, user, 0, zero_scores)
        for name in ("perfect", "perfect too")
        for user in (1, 2)
    ]
    return rows + [("b", 0, 3, 0, 1, 1, None), ("lone", 0, 0, 0, 1, 4, zero_scores)]


def _make_logs(rng: random.Random) -> list[tuple]:
    def make_log(num_trials: int, newline: str, stddev: float = 0.05) -> str:
        def random_metrics() -> str:
            return ", ".join(
                f"{name}: {rng.gauss(0.5, stddev):.6f}"
                for name in ("hits@1", "map@5", "ndcg@100")
            )

        return "".join(
            f"Try: {i % 5}{rng.choice(['', ','])} Seed: {i}{newline}{random_metrics()},{newline}"
            for i in range(num_trials)
        )

    malformed_log = (
        "hits@1: 1e-1,hits@1: -.5 , hits@1: +2.,hits@1: 1e999, hits@1: nan, hits@1:0.3, Hits@1: 0.3\n\n"
        " Try: 3, Seed: 30 \r\nTest hits@1: 0.3, map@5: 0.25x, map@05: 0.5\nTry: 4 Seed: 40 extra\nmap@5: 0.5\n"
        "Epoch: 0 Loss: 1.5Hits@1: 0.2\r\nEpoch: 0, Loss: nan Loss: 2, Val loss: 1e-3 Test hits@1: .5\n"
        " Epoch: 1 Loss: 1\nEpoch: x\nEpoch: 12 Loss: -2.5E+1e Train Accuracy: 1 Test Accuracy: \nndcg@100: "
    )
    texts = [
        make_log(12, "\n"),
        make_log(5, "\r\n"),
        make_log(3, "\n"),
        make_log(2, "\n"),
        make_log(1, "\n"),
        malformed_log,
        "",
        None,
    ]
    texts += [make_log(4, "\n", 0), make_log(7, "\n", 0), make_log(9, "\n")]
    names = [
        "b",
        "B",
        "a b",
        "～",
        "\U0001f5fa",
        "untidy",
        "empty",
        "null",
        "flat",
        "flat too",
        "alone",
    ]
    return [
        (f"{name}.txt", "other" if name == "alone" else "main", text)
        for name, text in zip(names, texts)
    ]


def make_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    vectors = np_rng.normal(size=(len(USERS), 2, 128))
    vectors[4], vectors[6], vectors[:, :, 17] = 0, vectors[5], 0.1
    raw_arrays = [
        "[1, 2]",
        " [ 1 ,2,\t3 ] ",
        f"[-1, {MAX_INT64}]",
        f"[1, {2**63}]",
        "[1]",
        "[]",
        "",
        None,
        "[1, 2",
        "1, 2",
    ]
    raw_arrays += [
        "[1, null]",
        "[1, nan]",
        "[1, 2.0]",
        '[1, "2"]',
        "[1, 2] x",
        "[1, 2,]",
        "[01, 2]",
        "[[1], [2]]",
    ]
    lines = [
        "5: 1:10 0:20 3:30 ",
        "\t 5:\t1:10  02:20\x0b3:30 4:40\r",
        "5: 1:10 2:20",
        "5:1:10 2:20 3:30 4:40",
    ]
    lines += [
        "5: 1:10 2:20 3:",
        "1:10 2:20 3:30 4:40",
        "5: 1:10 2:20 -3:30",
        f"{2**63}: 1:1 2:2 3:3",
        "5: ١:1 2:2 3:3",
    ]
    lines += [
        f"{MAX_INT64}:" + " 7:8" * 20_000,
        "6:" + " 7:8" * 150 + f" 1:{2**63}",
        "",
        None,
    ]
    return {
        "checkins": _make_checkins(rng),
        "friendships": _make_friendships(rng),
        "activity_rows": [(i, i % 3, text, text) for i, text in enumerate(raw_arrays)]
        * 2
        + [(90, None, "[1, 2]", "[1, 2]"), (91, 1, "[1, 2]", "[1, 2, 3]")],
        "activity_lines": list(enumerate(lines)),
        "user_sequences": _make_sequences(rng),
        "requests": _make_requests(rng),
        "sector_places": [
            (cell, float(cell), float(i % 3))
            for cell in range(0, 225, 2)
            for i in range(cell % 70 + 1)
        ],
        "user_vectors": [
            (user, *pair.tolist())
            for user, pair in zip([*USERS[:8], *USERS[10:], 999], vectors)
        ],
        "view_vectors": _make_views(np_rng),
        "cell_scores": _make_scores(np_rng),
        "run_logs": _make_logs(rng),
    }
