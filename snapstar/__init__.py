"""Snapshot warehouse for issue-tracker exports, built on PySpark.

Weekly exports of an issue tracker are cleaned, validated and folded into a
star schema whose fact keeps every exported state of every issue as a type 2
history. Measures and reports read that star.
"""
