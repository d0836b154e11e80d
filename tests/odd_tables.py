"""Small edge-case tables for tests. All rows, including the corrupted ones, are synthetic."""

import json
import random
from dataclasses import asdict
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyrun import schemas
from tallyrun.plans.options import STANDARD_VARIANTS
from tallyrun.plans.sizes import SIZES
from tallyrun.plans.steps import REQUIRED_STEPS, STEPS

# 30 minutes before daylight saving time starts in New York, the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)
HEADER = ",".join(schemas.TRANSACTION_COLUMNS)

SETTINGS = {
    "category_meta": [
        ("Books", "media", "C"),
        ("books", "media", "B"),
        ("Café", "pantry", "A"),
        ("Rugs, Mats", "interior", "B"),
        ("Unsold", "outdoors", "C"),
    ],
    "price_ranges": [("Books", 5.0, 80.0), ("Café", 0.1, 1.1), ("Unsold", 1.0, 2.0)],
    "run_variants": [
        (v.name, 2 * v.order, asdict(v.options)) for v in reversed(STANDARD_VARIANTS)
    ],
}

# The last two values sort differently by code point than by UTF-16 code unit.
CATEGORIES = [
    "Books",
    "BOOKS",
    " Books ",
    "Café",
    "Café",
    "Rugs, Mats",
    '12"',
    "NA",
    "～",
    "😀",
]
REGIONS = ["North", "North ", "null", 'a,"b"\\', "x" * 1200]
CLUSTERS = ["1dn", "3dn", "5dn-é", "", "unlisted"]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(schemas.TABLES[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all tables to ``folder``; omitted tables use their ``SETTINGS`` rows or are empty."""
    for name in schemas.TABLES:
        write_table(folder / f"{name}.parquet", name, (SETTINGS | rows).get(name, []))
    return str(folder)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    uploads, lines = _generate_uploads(rng)
    return {
        "shop_transactions": _generate_transactions(rng),
        "uploads": uploads,
        "upload_lines": lines,
        "storage_clusters": [
            ("1dn", 1, 1, 1024),
            ("3dn", 3, 3, 768),
            ("5dn-é", 5, 3, 2048),
            ("with_underscore", 2, 2, 512),
            ("idle", 2, 1, 512),
            ("", 0, 0, 0),
        ],
        "run_entries": _generate_run_entries(rng),
        "run_files": _generate_run_files(rng),
        "step_samples": _generate_step_samples(rng),
    }


def _generate_transaction(rng: random.Random) -> tuple:
    return (
        rng.choice([1, 2**40, -3, rng.randint(4, 40), rng.randint(4, 40)]),
        rng.choice([7, 100, rng.randint(1, 30), rng.randint(1, 30)]),
        rng.choice([1, 1, 2, 3, 20, 21, 0, -3]),
        rng.choice(
            [
                0.0,
                0.1,
                0.3,
                1.1,
                5.0,
                8.05,
                12.5,
                49.99,
                50.0,
                80.0,
                299.99,
                300.0,
                -2.01,
            ]
        ),
        rng.choice([0.0, 0.1, 0.101, 0.15, 0.35, 0.45, 0.5, 0.5, 0.501, 1.0, -0.05]),
        rng.choice(["Books"] * 4 + CATEGORIES),
        rng.choice(["card", "Card", " ", "cash"]),
        rng.choice(REGIONS),
    )


def _generate_transactions(rng: random.Random) -> list[tuple]:
    valid_row = (1, 2, 3, 4.0, 0.2, "Books", "card", "North")
    missing_values = [[None]] * 3 + [[None, nan, inf, -inf]] * 2 + [[None, ""]] * 3
    rows = [_generate_transaction(rng) for _ in range(700)]
    for i, values in enumerate(missing_values):
        rows += [(*valid_row[:i], value, *valid_row[i + 1 :]) for value in values]
    rows += [(None,) * 8, (1, 2, None, nan, 0.2, "", "card", "North")]
    rows += [(5, 5, 9, 999.0, 0.2, "Copies", "card", "North")] * 350
    rows += [(50, 50, sign, 10.0, 0.2, "Refunded", "card", "South") for sign in (1, -1)]
    rows += [(51, 51, 2_000_000, 9_999_999_999.99, 0.125, "Jets", "wire", "Sky")]
    rng.shuffle(rows)
    return rows


def _format_csv_line(row: tuple) -> str:
    fields = ["" if value is None else str(value) for value in row]
    return ",".join(
        '"' + f.replace('"', '""') + '"' if {",", '"'} & set(f) else f for f in fields
    )


EDGE_CASE_CSV_LINES = [
    "",
    " ",
    HEADER,
    ",,,,,,,",
    '"","","","","","","",""',
    '"1","2","3","4.50","0.2","Rugs, Mats","""",","',
    "1,2,3,4.5,0.2,Books,card",
    "1,2,3,4.5,0.2,Books,card,North,",
    '1,2,3,4.5,0.2,12",card,North',
    '1,2,3,4.5,0.2,"Books"x,card,North',
    '1,2,3,4.5,0.2, "Books",card,North',
    '1,2,3,4.5,0.2,Books,card,"Nor',
    '1,2,3,4.5,0.2,Books,card,"' + 'long "" text, ' * 3000 + '"',
    "1,2,3,4.5,0.2,NA,null, ",
    "1,2,3,4.5,0.2,Books,card,North ",
    "-0,0000000000000000000000007,-3,-4.5,0.2,Books,card,North",
    "1,2,7,4.123456,0.10005,Books,card,North",
    "1,2,1,0.0125,0.6,Books,card,North",
    "9223372036854775807,-9223372036854775808,2147483647,1,0.5,Books,card,North",
    *(
        f"{user_id},2,3,4.5,0.2,Books,card,North"
        for user_id in (2**63, "+1", " 1", "1.0", "١", "-", "1\x85")
    ),
    *(f"1,2,{quantity},4.5,0.2,Books,card,North" for quantity in (2**31, "3 pcs")),
    *(
        f"1,2,3,{price},0.2,Books,card,North"
        for price in ("4.", ".5", "1e3", "NaN", '"4,5"', "9" * 400)
    ),
]


def _generate_uploads(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    bodies = [EDGE_CASE_CSV_LINES, *([line] for line in EDGE_CASE_CSV_LINES)]
    bodies += [
        [_format_csv_line(_generate_transaction(rng)) for _ in range(rng.randrange(12))]
        for _ in range(40)
    ]
    uploads = [(-1, "/never/sent", at(0), 0)]
    lines = []
    for upload_id, body in enumerate(bodies):
        n_rows = sum(line != "" for line in body)
        path = (
            rng.choice(["/busy", "/Busy", f"/p{rng.randrange(25)}"])
            if upload_id
            else "/odd"
        )
        candidate_counts = [n_rows] * 3 + [n_rows + 1, n_rows - 1, None]
        declared_count = rng.choice(candidate_counts) if upload_id else n_rows
        if upload_id % 17 != 16:
            uploads.append(
                (upload_id, path, at(900 * rng.randrange(6)), declared_count)
            )
        lines += [(upload_id, *line) for line in enumerate([HEADER, *body], start=1)]
    uploads += [
        (900, "/emptied", at(0), 1),
        (-2, "/emptied", at(1), 0),
        (901, "/lost", at(0), 5),
    ]
    lines += [(900, 2, "1,2,3,4.5,0.2,Gone,card,North")]
    rng.shuffle(lines)
    return uploads, lines


def _generate_label(rng: random.Random, variant: str) -> str:
    if rng.random() < 0.1:
        return rng.choice(
            [
                "",
                "_",
                "__",
                "a_b",
                "～",
                "😀",
                "3m_1dn_cache",
                "3M_1dn_cache ",
                "3M_../x_y\nz",
            ]
            + ["1M_with_underscore_aqe", f"3M_{'y' * 300}_aqe", '3M_1dn_"\\']
        )
    return f"{rng.choice(SIZES)}_{rng.choice(CLUSTERS)}_{variant}"


def _generate_run(rng: random.Random, missing_values: list) -> tuple:
    """Generate a run as (label, timestamp, total time, peak RAM, options, checkpoints).

    Each metric is occasionally replaced by one of ``missing_values``.
    """

    def sample_metric(*values: float) -> float | None:
        return rng.choice(missing_values) if rng.random() < 0.08 else rng.choice(values)

    variant = rng.choice(STANDARD_VARIANTS)
    steps = rng.choice(
        [REQUIRED_STEPS, STEPS, STEPS, STEPS[2:], (*STEPS, "8_verify"), ()]
    )
    checkpoints = {
        step: {
            "elapsed_s": sample_metric(0.0, 1.001, 2.5, -1.0),
            "ram_mb": sample_metric(300.1, 512.0, 800.7),
        }
        for step in steps
    }
    if rng.random() < 0.05:
        checkpoints = rng.choice([None, {**checkpoints, "4_join": None}])
    options = asdict(variant.options)
    if rng.random() < 0.2:
        overrides = [
            {"aqe": None},
            {"repartition": 2},
            {"coalesce": -1},
            {"cache_prefilter": True},
        ]
        options = rng.choice([None, *(options | override for override in overrides)])
    total_s = sample_metric(
        0.0, -1.0, 0.001, 20.0, 21.0, 21.001, 60.0, round(rng.uniform(5, 400), 3)
    )
    saved_at = at(60 * rng.randrange(120) + rng.choice([0, 0, 0.000001]))
    peak_ram_mb = sample_metric(0.0, 512.0, 768.0, 800.7)
    return (
        _generate_label(rng, variant.name),
        saved_at,
        total_s,
        peak_ram_mb,
        options,
        checkpoints,
    )


def _generate_run_entries(rng: random.Random) -> list[tuple]:
    runs = [_generate_run(rng, [None, nan]) for _ in range(450)]
    for _ in range(250):
        total_s = round(rng.gauss(60, 1) * rng.choice([1] * 12 + [0.5, 1.2, 2, 8]), 3)
        runs.append(
            ("3M_3dn_baseline", at(30 * rng.randrange(200)), total_s, 700.0, None, None)
        )
    runs += rng.sample(runs, 40)
    rng.shuffle(runs)
    return [(3 * i - 100, *run) for i, run in enumerate(runs)]


def _generate_run_files(rng: random.Random) -> list[tuple]:
    fields = (
        "experiment",
        "timestamp",
        "total_s",
        "peak_ram_mb",
        "opts",
        "checkpoints",
    )
    texts = []
    for _ in range(25):
        entries = [
            dict(zip(fields, _generate_run(rng, [None])))
            for _ in range(rng.randrange(1, 12))
        ]
        del entries[0][rng.choice(fields)]
        entries.append(
            dict(reversed(entries[-1].items()), total_s=7, host={"name": "]}"})
        )
        json_options = {
            "indent": rng.choice([None, 2]),
            "ensure_ascii": rng.random() < 0.5,
        }
        texts.append(json.dumps(entries, default=datetime.isoformat, **json_options))
    valid_json = texts[0]
    texts += [
        valid_json,
        f"\n {valid_json}\n",
        "[]",
        "[{}]",
        None,
        "",
        " ",
        "null",
        '{"experiment": "lone"}',
    ]
    texts += [
        valid_json[:-1],
        valid_json[: len(valid_json) // 2],
        valid_json + valid_json,
        valid_json + "}",
    ]
    texts += ["[{'experiment': 'q'}]"]
    return [
        (file_id, at(600 * rng.randrange(8)), text)
        for file_id, text in enumerate(texts)
    ]


def _generate_step_samples(rng: random.Random) -> list[tuple]:
    samples = []
    for run_id in range(-2, 70):
        label = _generate_label(rng, "baseline")
        offset_s = 600 * rng.randrange(150) if run_id else -2e9
        step_lists = [
            STEPS,
            STEPS,
            STEPS[:3],
            (*STEPS[5:], "é"),
            ("7_WRITE", "😀", "～"),
        ]
        for step in rng.choice(step_lists):
            offset_s += rng.choice([0, 1, 30, 599.999999, 600, 601])
            duration_s = rng.choice([0.0005, -0.0005, 1.234499, 1800, 45])
            heap = rng.choice(
                [(2**30, 2**29), (2**18, 0), (0, 2**18), (None, 5), (7, None)]
            )
            step_label = label if rng.random() < 0.9 else _generate_label(rng, "cache")
            started_at = at(offset_s) - timedelta(seconds=duration_s)
            samples.append((run_id, step_label, step, started_at, at(offset_s), *heap))
    samples += rng.choices(samples, k=120)
    rng.shuffle(samples)
    return samples
