"""Keep tables up to date with Structured Streaming.

Each ``follow_*`` function starts a query that writes streaming DataFrames to a database. By default
it stops after processing the available data; with a trigger interval in ``every``, such as
``"1 minute"``, it keeps running. Its checkpoint is stored in the database, so a restart resumes
where it stopped.

Each ``stream_*`` function processes the available files in ``data_dir`` and returns the table.
Without ``location`` it is a dry run that writes to scratch space.

Source tables written by load jobs can also have updates and deletes, which the ``stream_*``
functions consume through :mod:`hemicycle.streaming.changes`.

Documents can arrive years late and none may be dropped, so no query has a watermark. Spark's state
store holds aggregates bounded by the number of calendar periods, and the paths seen in a directory
tree; per-roll-call state is stored in tables.
"""
