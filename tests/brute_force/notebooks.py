"""Reference implementations of the notebook jobs. Each job takes one notebook with its ``workload`` attached."""

import json
import re
from collections import Counter, namedtuple
from decimal import ROUND_HALF_UP, Decimal

from lakewright.notebooks.ansi import ANSI_OFF_LINE, CONFIDENCE, ANSI_PATTERNS
from lakewright.notebooks.cells import CELL_SEPARATOR
from lakewright.notebooks.references import (
    LOCAL_DEFINITION_PATTERNS,
    legacy_catalog_patterns,
)

Cell = namedtuple("Cell", "index language lines")
Line = namedtuple("Line", "cell index physical logical")
Site = namedtuple("Site", "cell line column name text language snippet")


def split_lines(text):
    return re.findall(r"(?!\Z)([^\r\n]*)(?:\r\n|\r|\n|\Z)", text)


def unprefixed(line):
    return re.sub(r"\A# MAGIC( |\Z)", "", line)


def parse_cells(notebook, column="source_text"):
    """Parse the text in ``column`` into cells, or return ``None`` if it is null or malformed."""
    text = notebook[column]
    path = notebook["file_path"].lower()
    if text is None:
        return None
    if path.endswith(".sql"):
        return [Cell(0, "sql", split_lines(text))]
    if path.endswith(".ipynb"):
        try:
            entries = enumerate(json.loads(text).get("cells") + [])
            sources = {
                i: "".join(e.get("source", ""))
                for i, e in entries
                if e.get("cell_type") == "code"
            }
        except (ValueError, AttributeError, TypeError):
            return None
        is_sql = re.compile(r"[^\S\r\n]*%sql").match
        return [
            Cell(i, "sql" if is_sql(code) else "python", split_lines(code))
            for i, code in sources.items()
        ]

    lines = split_lines(text)
    bounds = [
        -1,
        *(i for i, line in enumerate(lines) if line.strip() == CELL_SEPARATOR),
        len(lines),
    ]
    bodies = [lines[start + 1 : end] for start, end in zip(bounds, bounds[1:])]
    magics = [
        re.match(r"\s*%(sql|md|scala|r)", "\n".join(map(unprefixed, body)))
        for body in bodies
    ]
    return [
        Cell(i, magic[1] if magic else "python", body)
        for i, (magic, body) in enumerate(zip(magics, bodies))
    ]


def flatten_lines(cells):
    return [
        Line(cell, i, text, unprefixed(text))
        for cell in cells or []
        for i, text in enumerate(cell.lines)
    ]


def is_code(line):
    non_code_prefixes = ("%", "--" if line.cell.language == "sql" else "#")
    return line.cell.language != "md" and not (line.logical.strip() or "%").startswith(
        non_code_prefixes
    )


def is_executable(cell):
    lines = flatten_lines([cell])
    return any(map(is_code, lines)) and all(
        line.logical.strip()[:3] != "%md" for line in lines
    )


def find_sites(cells, patterns):
    return sorted(
        Site(
            line.cell.index,
            line.index,
            match.start(),
            p.name,
            match[0],
            line.cell.language,
            line.logical.strip()[:160],
        )
        for line in filter(is_code, flatten_lines(cells))
        for p in patterns
        for match in re.finditer(p.regex, line.logical, re.IGNORECASE)
    )


def export_notebook(notebook, bodies):
    if notebook["file_path"].lower().endswith(".py"):
        return f"{CELL_SEPARATOR}\n".join("\n".join(body) + "\n" for body in bodies)
    return None


def key_of(text):
    return "".join(text.lower().replace("`", "").split())


def divide_half_up(part, total, places):
    return float(
        (Decimal(part) / total).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    )


def get_table_mapping(notebook):
    entries = (
        entry for entry in notebook["workload"].get("name_mapping") or [] if entry
    )
    pairs = [
        ((e["old_name"] or "").strip().lower(), (e["new_name"] or "").strip())
        for e in entries
    ]
    return {
        old: new
        for old, new in pairs
        if new and re.fullmatch(r"hive_metastore\.\w+\.\w+", old)
    }


def with_try_casts(line):
    return re.subn(
        r"(?i)(?<!\w)cast(?=\s*\()",
        lambda match: ("TRY_" if match[0] == "CAST" else "try_") + match[0],
        line,
    )


def make_renamer(notebook):
    """Build a function that remaps table names in a line, returning the new line and each old name's part count."""
    mapping = get_table_mapping(notebook)
    local_names = {name for _, name in shadowed_names(notebook)}
    default_database = (
        (notebook["workload"].get("default_database") or "").strip().lower()
    )

    def find_replacement(line, start):
        before, rest = line[:start], line[start:]
        after_keyword = re.search(r"(?i)\b(from|join|into|update|table)\s+\Z", before)
        identifier = re.match(r"\w+(\.\w+){0,2}", rest)[0]
        next_char = rest[len(identifier) :][:1]
        num_parts = identifier.count(".") + 1
        if num_parts == 3 and not before.endswith("."):
            return identifier, mapping.get(identifier.lower())
        if num_parts == 2 and before.endswith(("'", '"')) and next_char in ("'", '"'):
            return identifier, mapping.get(f"hive_metastore.{identifier.lower()}")
        if after_keyword and next_char != "." and identifier not in local_names:
            return identifier, mapping.get(
                f"hive_metastore.{identifier}"
                if num_parts == 2
                else f"{default_database}.{identifier}"
            )
        return identifier, None

    def rename(line):
        renamed, part_counts = line, []
        for word in reversed(list(re.finditer(r"\w+", line))):
            old, new = find_replacement(line, word.start())
            if new:
                renamed = (
                    renamed[: word.start()] + new + renamed[word.start() + len(old) :]
                )
                part_counts.append(old.count(".") + 1)
        return renamed, part_counts

    return rename


def find_plain_names(notebook):
    pattern = r"(?i)(?<![\w.])hive_metastore(?:\.[a-z_]\w*){2}"
    lines = (
        line
        for line in flatten_lines(parse_cells(notebook))
        if line.cell.language != "md"
    )
    return {
        (line.cell.index, name)
        for line in lines
        for name in re.findall(pattern, line.logical)
    }


def notebook_cells(notebook):
    for cell in parse_cells(notebook) or []:
        yield notebook["notebook_id"], *cell, list(
            map(unprefixed, cell.lines)
        ), is_executable(cell)


def ansi_site_scan(notebook):
    for site in find_sites(parse_cells(notebook), ANSI_PATTERNS):
        yield notebook["notebook_id"], *site[:4], CONFIDENCE[
            site.name
        ], site.language, site.snippet


def ansi_remediation_choice(notebook):
    if (cells := parse_cells(notebook)) is not None:
        site_counts = Counter(site.name for site in find_sites(cells, ANSI_PATTERNS))
        remediation = {(): "none", ("EXPLICIT_CAST",): "cast"}.get(
            tuple(site_counts), "flag"
        )
        yield notebook["notebook_id"], *(
            site_counts[p.name] for p in ANSI_PATTERNS
        ), site_counts.total(), remediation


def ansi_cast_remediation(notebook):
    if (cells := parse_cells(notebook)) is not None:
        counts = [sum(with_try_casts(line)[1] for line in cell.lines) for cell in cells]
        bodies = [[with_try_casts(line)[0] for line in cell.lines] for cell in cells]
        yield notebook["notebook_id"], sum(counts), sum(
            map(bool, counts)
        ), export_notebook(notebook, bodies)


def ansi_flag_remediation(notebook):
    bodies = [cell.lines for cell in parse_cells(notebook) or []]
    if bodies and (
        text := export_notebook(notebook, [bodies[0], [ANSI_OFF_LINE], *bodies[1:]])
    ):
        yield notebook["notebook_id"], len(bodies) + 1, text


def shadowed_names(notebook):
    texts = [
        "\n".join(map(unprefixed, c.lines))
        for c in parse_cells(notebook) or []
        if c.language != "md"
    ]
    names = {
        n.lower()
        for text in texts
        for p in LOCAL_DEFINITION_PATTERNS
        for n in re.findall(f"(?i){p.regex}", text)
    }
    return [(notebook["notebook_id"], name) for name in names]


def legacy_reference_sites(notebook):
    for site in find_sites(parse_cells(notebook), legacy_catalog_patterns()):
        yield notebook["notebook_id"], *site[:5], key_of(site.text), site.snippet


def unmapped_references(notebook):
    mapping = get_table_mapping(notebook)
    return [
        (notebook["notebook_id"], *ref)
        for ref in find_plain_names(notebook)
        if ref[1].lower() not in mapping
    ]


def table_reference_remap(notebook):
    if (cells := parse_cells(notebook)) is not None:
        rename = make_renamer(notebook)
        counts_by_parts = Counter(
            num_parts
            for line in flatten_lines(cells)
            for num_parts in rename(line.logical)[1]
        )
        text = export_notebook(
            notebook, [[rename(line)[0] for line in cell.lines] for cell in cells]
        )
        yield notebook["notebook_id"], counts_by_parts[3], counts_by_parts[
            2
        ], counts_by_parts[1], text


def rewrite_change_log(notebook):
    for reason, rewrite in {
        "cast": with_try_casts,
        "remap": make_renamer(notebook),
    }.items():
        for line in flatten_lines(parse_cells(notebook)):
            if (new_line := rewrite(line.physical)[0]) != line.physical:
                yield notebook[
                    "notebook_id"
                ], line.cell.index, line.index, reason, line.physical, new_line


def residual_sites(notebook):
    original = parse_cells(notebook)
    migrated = parse_cells(notebook, "migrated_text")
    if original is None:
        return
    code_lines = [
        line.logical.lower() for line in flatten_lines(migrated) if is_code(line)
    ]
    if not any(
        "spark.sql.ansi.enabled" in line and "false" in re.findall(r"\w+", line)
        for line in code_lines
    ):
        for site in find_sites(migrated, ANSI_PATTERNS):
            yield notebook["notebook_id"], *site[:4], "ansi", site.snippet
    remaining = find_sites(migrated, legacy_catalog_patterns())
    for key, count in Counter(
        key_of(site.text) for site in find_sites(original, legacy_catalog_patterns())
    ).items():
        for site in [site for site in remaining if key_of(site.text) == key][:count]:
            yield notebook["notebook_id"], *site[:3], key, "metastore", site.snippet


def change_coverage(notebook):
    original = parse_cells(notebook)
    if original is None or parse_cells(notebook, "migrated_text") is None:
        return
    residual_categories = [site[5] for site in residual_sites(notebook)]
    patterns_by_category = {
        "ansi": ANSI_PATTERNS,
        "metastore": legacy_catalog_patterns(),
        "overall": (*ANSI_PATTERNS, *legacy_catalog_patterns()),
    }
    for category, patterns in patterns_by_category.items():
        total = len(find_sites(original, patterns))
        residual = sum(category in (c, "overall") for c in residual_categories)
        resolved = total - min(total, residual)
        yield notebook["notebook_id"], category, total, residual, resolved, (
            divide_half_up(resolved, total, 4) if total else 1.0
        )


def execution_coverage(notebook):
    run = notebook["last_run"]
    cells = parse_cells(notebook, "migrated_text")
    if run is not None and cells is not None:
        succeeded = run["result_state"] == "SUCCESS" and not run["error_text"]
        executable = [cell.index for cell in cells if is_executable(cell)]
        num_executed = sum(
            succeeded or index < (run["first_failing_cell"] or 0)
            for index in executable
        )
        yield notebook["notebook_id"], succeeded, len(executable), num_executed, (
            divide_half_up(num_executed, len(executable), 4) if executable else 1.0
        )


def notebook_migration_run(notebook):
    for _, *counts, text in table_reference_remap(notebook):
        if text is not None:
            [(*_, remediation)] = ansi_remediation_choice(notebook)
            if remediation != "none":
                rewrite = (
                    ansi_cast_remediation
                    if remediation == "cast"
                    else ansi_flag_remediation
                )
                [(*_, text)] = rewrite(notebook | {"source_text": text})
            *_, (_, _, total, residual, _, coverage) = change_coverage(
                notebook | {"migrated_text": text}
            )
            yield notebook["notebook_id"], sum(
                counts
            ), remediation, text, total, residual, coverage, coverage == 1


def ansi_flag_retirement(notebook):
    def is_ansi_off_flag(line):
        text = line.logical.lower()
        return (
            is_code(line)
            and "spark.sql.ansi.enabled" in text
            and "false" in re.findall(r"\w+", text)
        )

    standalone_pattern = r"""(?i)(\w+\.conf\.set\(['"]{0}['"],\s*['"]?false['"]?\)|set\s+{0}\s*=\s*false;?)\s*"""
    is_standalone = re.compile(
        standalone_pattern.format(r"spark\.sql\.ansi\.enabled")
    ).fullmatch
    cells = parse_cells(notebook, "migrated_text")
    if flag_lines := [
        line.logical for line in flatten_lines(cells) if is_ansi_off_flag(line)
    ]:
        is_cast_site = [
            site.name == "EXPLICIT_CAST" for site in find_sites(cells, ANSI_PATTERNS)
        ]
        action = (
            "keep"
            if not all([*is_cast_site, *map(is_standalone, flag_lines)])
            else "rewrite" if is_cast_site else "drop"
        )
        bodies = [
            [
                line.physical
                for line in flatten_lines([cell])
                if not is_ansi_off_flag(line)
            ]
            for cell in cells
        ]
        if action == "rewrite":
            bodies = [[with_try_casts(line)[0] for line in body] for body in bodies]
        text = None if action == "keep" else export_notebook(notebook, bodies)
        yield notebook["notebook_id"], len(flag_lines), sum(
            is_cast_site
        ), is_cast_site.count(False), action, text
