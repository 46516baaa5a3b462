"""Operators that prepare training text: filters, deduplication,
decontamination, packing and token output for corpora held as DataFrames.

A corpus is a ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source``
and any further columns. Operators take DataFrames and parameters;
:mod:`quotewise.llm.jobs` holds the jobs that run them over stored tables.
"""
