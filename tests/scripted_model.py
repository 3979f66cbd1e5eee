"""Stub model for all evaluation steps. A step fails when its input contains that step's trigger word."""

import json
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAILURE_TRIGGERS = {
    "ideas": "unimaginable",
    "case": "unwritable",
    "candidate": "unanswerable",
    "grade": "ungradable",
}
SUBJECT_FIELDS = {
    "ideas": "task_description",
    "case": "scenario",
    "candidate": "prompt",
    "grade": "output_text",
}


def scripted_model(request: dict) -> str:
    step = request["step"]
    input_text = request[SUBJECT_FIELDS[step]]
    if FAILURE_TRIGGERS[step] in input_text:
        if step == "candidate":
            raise TimeoutError("no answer")
        return "Sorry, no JSON today."
    responses = {
        "ideas": json.dumps(input_text.split()),
        "case": json.dumps(
            {"prompt_inputs": {"word": input_text}, "solution_criteria": ["repeats it"]}
        ),
        "candidate": input_text,
        "grade": json.dumps({"score": 8, "reasoning": "It does."}),
    }
    return responses[step]
