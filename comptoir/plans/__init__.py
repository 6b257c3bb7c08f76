"""Batch jobs and reports, organized by subject area.

Each area has two layers. DataFrame transformations contain the logic and work with any source.
The exported jobs take ``(spark, data_dir)``, apply those transformations to the tables in that
directory and return the result; any writes go to scratch storage.

If a job can be expressed in SQL, ``<job>.sql`` next to its code is a DuckDB reference query over
the input tables and the views in ``comptoir/domain``. Tests compare the job's output against it.
"""
