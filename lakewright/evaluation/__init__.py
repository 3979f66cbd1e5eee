"""Batch prompt evaluation: generate test cases, run a candidate model on them, grade the outputs, and report.

The caller supplies each model as a function that takes a request and returns the reply text. A request is a dict
with the rendered ``prompt``, the pipeline ``step`` ('ideas', 'case', 'candidate' or 'grade'), a
``request_id`` that is stable across retries, and the values used to build the prompt.
"""
