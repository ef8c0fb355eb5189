"""Analyses and jobs built from `karyoflow.operators`.

Plans take DataFrames or paths and are independent of a study's storage layout. Unless stated
otherwise, ``reads`` is the output of `karyoflow.operators.reads.mapped_reads`.
"""
