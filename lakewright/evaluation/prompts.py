"""Prompt rendering for test cases, and model instructions for each evaluation step."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.collections import deduplicate_by_key
from lakewright.functions.logic import make_struct
from lakewright.functions.text import render_template

INSTRUCTIONS = {
    "ideas": (
        "The JSON below describes a task and names its inputs. Think of as many clearly different situations "
        "for testing it as idea_count says. Reply with nothing but a JSON array of one-sentence strings."
    ),
    "case": (
        "The JSON below describes a task, names its inputs and gives a scenario. Make up one test case for "
        'the scenario. Reply with nothing but a JSON object with "prompt_inputs", which maps exactly those '
        'input names to texts, and "solution_criteria", a short list of what a right answer must do.'
    ),
    "grade": (
        "The JSON below holds a task, its inputs, an output and the criteria for it. Judge the output by "
        "those criteria alone, from 1 (useless) to 10 (flawless); give at most 3 if it misses a mandatory "
        'one. Reply with nothing but a JSON object with the lists "strengths" and "weaknesses", a brief '
        '"reasoning", and the "score" as a number.'
    ),
}


def render_case_prompt() -> Column:
    """Render a case's ``prompt_template`` with its ``prompt_inputs``, using the last non-null value for each name."""
    non_null_inputs = F.filter(
        "prompt_inputs", lambda entry: entry["input_value"].isNotNull()
    )
    return render_template(
        F.col("prompt_template"),
        F.map_from_entries(deduplicate_by_key(non_null_inputs, "input_name")),
    )


def build_request(
    step: str, id_col: str, prompt: Column | None = None, **values: Column
) -> Column:
    """Build a model request struct. The prompt defaults to the step's instructions followed by ``values`` as JSON."""
    if prompt is None:
        prompt = F.concat(
            F.lit(f"{INSTRUCTIONS[step]}\n\n"), F.to_json(make_struct(**values))
        )
    return make_struct(
        request_id=F.concat(F.lit(f"{step}-"), id_col),
        step=step,
        prompt=prompt,
        **values,
    )
