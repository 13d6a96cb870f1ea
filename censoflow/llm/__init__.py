"""Operators that prepare text for language-model training: exact and near
deduplication, quality scoring, secret and license scans, mixing, tokenising
and scoring.  Each takes DataFrames and returns DataFrames."""
