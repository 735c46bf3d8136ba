"""fleetcare: condition and upkeep analytics for equipment fleets on Apache Spark.

The library validates raw sensor readings and change requests, trains and applies a
decision-tree condition model, merges changes into equipment, maintenance, alert and
staff snapshots, and produces the dashboards, lists, feeds and exports a maintenance
team works from.  Every job is a DataFrame plan: the heavy lifting runs on executors.

Layout:
    schema        table schemas and the fixed vocabularies
    session       a session builder with settings suited to these jobs
    sources/      typed table loading, snapshot and export sinks, table upgrades
    functions/    column expressions: validation rules, labels, search, formatting
    operators/    DataFrame-to-DataFrame operators (views, reports, changes, model)
    plans/        runnable jobs: each takes (spark, source folder, parameters)
    streaming/    Structured Streaming versions of ingestion and per-asset state
"""

__version__ = "0.1.0"
