"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents and returns DataFrames; the
modules are independent of the request-log jobs and only share the helpers of
:mod:`trafficlens.session`.  :mod:`trafficlens.llm.queries` applies each
operator to whole tables.
"""
