"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with a text column and returns a DataFrame;
:mod:`eventlab.llm.corpus` holds the jobs that apply them to a folder of tables.
"""
