"""Preparing text corpora for language-model training: extraction, quality
rules, duplicate removal, decontamination, toxicity scores, packing and chat
formatting.  Each operator is a function from DataFrames to a DataFrame; its
``run_*`` function applies it to the tables of one folder."""
