"""Streaming jobs that incrementally update tables as files arrive in a source folder.

Each job stores its tables and checkpoint in `target` and resumes from there. By default, a job
processes the available files and returns its table. With a trigger interval in `every`, such as
"1 minute", it keeps running. `files_per_batch` limits the micro-batch size.

Telemetry can arrive hours late and must still be processed, so no watermarks are used. State that grows
over time is stored in tables partitioned by day, and each batch reads only the affected partitions.
"""
