"""Experiment jobs: generate data, run the timed report, sweep the variants and compare runs.

The jobs share a storage root with this layout::

    data/transactions.csv   input CSV file or directory of CSV files
    output/LABEL/agg        report output of one run
    output/LABEL/top_rows   that run's top-ranked row counts per market
    results/runs            JSON run log
    results/tables          comparison tables
"""
