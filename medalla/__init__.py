"""medalla: a PySpark medallion library for yearly public-education CSV drops.

Raw text rows with lineage are typed, filtered by what each instance selected and
deduplicated into staging tables; staging is grouped into curated relations and
dashboard tables; quality, reconciliation and run-metadata jobs check every layer.
Every job is a lazy DataFrame function: table and column names come in as
arguments, nothing is collected to the driver, and Catalyst plans the work.
"""

__version__ = "0.1.0"
