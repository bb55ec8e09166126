"""Structured Streaming jobs over incoming Parquet files.

Each job processes all available files and then returns its output table. Rerun it with the same ``output_dir`` to
resume after an interruption or to ingest new files. None of the jobs sets a watermark, because rows can arrive days
late and must not be dropped.
"""
