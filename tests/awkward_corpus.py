"""Generate a seeded fuzz corpus of edge-case notebooks. All content, including the malformed JSON, is synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.support import write_tables

FRAGMENTS = (
    *(
        "cast(",
        "CAST (x AS INT)",
        "Cast\t(",
        "try_cast(",
        "écast(",
        "𝐀cast(",
        "🚆cast(",
        "écast(",
        "²cast(",
    ),
    *(
        "caſt(",
        "cast",
        "(",
        "cast (",
        "to_date(",
        "TO_UNIX_TIMESTAMP (",
        "a div b",
        "DİV",
        "divide",
    ),
    *(
        "insert into",
        "INSERT  OVERWRITE",
        "'1.5' * 2",
        '2 - "٣"',
        "'1'+'2'+'3'",
        "x / 0",
        "mod(a, 0)",
    ),
    *(
        "FROM",
        "from",
        "join",
        "INTO",
        "Table",
        "update",
        "xfrom",
        "trips",
        "Trips",
        "stops",
        "table",
        "größe",
    ),
    *(
        "db.trips",
        "DB.Trips",
        "db.table",
        "db.stops.x",
        "'db.trips'",
        '"DB.STOPS"',
        "'db.größe\"",
        "other.trips",
    ),
    *(
        "hive_metastore.db.trips",
        "HIVE_METASTORE.DB.STOPS",
        "hive_metastore.db.unknown",
        "x.hive_metastore.db.trips",
    ),
    *(
        "`hive_metastore` . `db`.`trips`",
        "USE hive_metastore",
        "use `hive_metastore`",
        "hive_metastore.db.größe",
    ),
    *(
        "WITH trips AS (",
        ", stops as (",
        "create or replace temp view Größe",
        "createOrReplaceTempView('stops')",
    ),
    *(
        "with",
        "as (",
        "np.float",
        "df.write",
        "import imp",
        "sqlContext",
        "map(",
        "INTERVAL '1'",
        "'/mnt/x'",
    ),
    *("%sql", "%md", "%run", "%scala", "%r", "#", "--", "$1", "\\", "x" * 170),
)
LINE_PREFIXES = (
    "",
    "",
    "",
    "",
    " ",
    "\t",
    " ",
    "\x1f",
    "# MAGIC ",
    "# MAGIC ",
    "# MAGIC",
    "FROM ",
    "join\t",
)
FRAGMENT_SEPARATORS = (" ", " ", " ", " ", "", ".", "\t", " ", "\x0c")
CELL_SEPARATORS = (
    "# COMMAND ----------",
    " # COMMAND ---------- ",
    "# COMMAND -----------",
)
ANSI_OFF_LINES = (
    "SET spark.sql.ansi.enabled = FALSE",
    "false; spark.sql.ansi.enabled",
    "spark.sql.ansi.enabled=falsey",
)
MALFORMED_JSON = (
    "",
    "[]",
    "null",
    '{"cells": [',
    '{"cells": []} x',
    "{'cells': []}",
    '{"cells": 1}',
    '{"cells": [1]}',
)
EXTENSIONS = (".py", ".py", ".PY", ".sql", ".ipynb", ".IPYNB", ".scala", ".txt")

TABLE_MAPPING = (
    ("hive_metastore.db.trips", "wrong.db.trips"),
    (" HIVE_METASTORE.DB.TRIPS\t", " hive_metastore.db.stops "),
    ("hive_metastore.db.stops", r"new.$1.\stops"),
    ("hive_metastore.db.stops", " "),
    ("hive_metastore.db.table", "new.db.tab"),
    ("hive_metastore.db.größe", "new.db.size"),
    ("hive_metastore.other.trips", "new.other.trips"),
    ("db.unknown", "new.db.unknown"),
    (None, "new.db.nothing"),
    None,
)
WORKLOADS = (
    (
        1,
        "a",
        " 7.3 LTS",
        "17.3",
        " Hive_Metastore.DB",
        TABLE_MAPPING,
        None,
        None,
        1,
        0.5,
    ),
    (2, "b", "10.4.x-scala2.12", "15.4", "hive_metastore.old_db", TABLE_MAPPING),
    (3, "c", "latest", "15.4", None, None),
)


def write_fuzz_corpus(folder: Path, num_notebooks: int = 400, seed: int = 7) -> str:
    """Write the ``notebooks``, ``workloads`` and ``output_rows`` tables to ``folder``."""
    rng = random.Random(seed)
    output_rows = [_random_output_row(rng) for _ in range(30)]
    output_rows += [
        ("same", side, *row[2:]) for row in output_rows for side in ("old", "new")
    ]
    notebook_rows = [
        _random_notebook(rng, notebook_id) for notebook_id in range(num_notebooks)
    ]
    return write_tables(
        folder, notebooks=notebook_rows, workloads=WORKLOADS, output_rows=output_rows
    )


def _random_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(CELL_SEPARATORS if rng.random() < 0.85 else ANSI_OFF_LINES)
    content = "".join(
        rng.choice(FRAGMENT_SEPARATORS) + rng.choice(FRAGMENTS)
        for _ in range(rng.randrange(6))
    )
    return rng.choice(LINE_PREFIXES) + content.removeprefix(" ")


def _random_lines(rng: random.Random, max_lines: int) -> list[str]:
    lines = [
        _random_line(rng) + rng.choice(["\n", "\n", "\r\n", "\r"])
        for _ in range(rng.randrange(max_lines))
    ]
    return lines + [_random_line(rng)] * rng.randrange(2)


def _random_source(rng: random.Random, extension: str) -> str | None:
    if rng.random() < 0.03:
        return None
    if extension.lower() != ".ipynb":
        return "".join(_random_lines(rng, 14))
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_JSON)
    sources = (_random_lines(rng, 5) for _ in range(rng.randrange(4)))
    cells = [
        {
            "cell_type": rng.choice(["code", "code", "markdown"]),
            "source": rng.choice([s, "".join(s), '["x"]', s, s, 5]),
        }
        for s in sources
    ]
    return json.dumps(
        {"cells": cells}, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_notebook(rng: random.Random, notebook_id: int) -> tuple:
    extension = rng.choice(EXTENSIONS)
    outputs = [
        (
            rng.choice([*"abcdefgh", "same", None]),
            rng.choice([None, 0, 2]),
            rng.choice([None, 0.0, 1.0]),
            with_checksum,
        )
        for with_checksum in rng.choices([None, False, True], k=rng.randrange(3))
    ]
    last_run = (
        rng.choice(["SUCCESS", "FAILED", None]),
        rng.choice([None, "", "boom"]),
        rng.choice([None, 0, 1, 9]),
    )
    texts = _random_source(rng, extension), _random_source(rng, extension)
    workload_id = rng.choice([1, 1, 1, 2, 3, 4, None])
    path = f"_a b/ü%20+{notebook_id}{extension}"
    return (
        notebook_id,
        workload_id,
        path,
        *texts,
        rng.choice([outputs, [*outputs, None], None]),
        rng.choice([last_run, None]),
    )


def _random_output_row(rng: random.Random) -> tuple:
    return (
        rng.choice("abcdefg"),
        rng.choice(["old", "new", "other"]),
        rng.choice([None, -7]),
        rng.choice([None, "", 'R"\\\n7', "é🚆"]),
        rng.choice([None, datetime(2025, 6, 1), datetime(2025, 6, 1, 8, 5, 0, 999999)]),
        rng.choice([None, Decimal("0.00"), Decimal("-2.40")]),
    )
