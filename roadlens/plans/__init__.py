"""End-to-end jobs and reports.

``intersection``: time-of-day plans per intersection from camera counts.
``group``: shared plans per group of intersections from direction counts.
``travel``: travel times and volumes from roadside-reader detections.
``quality``: ingest, upkeep and data-quality reports.
The ``*_sql`` modules hold DuckDB SQL that states the same reports independently.
"""
