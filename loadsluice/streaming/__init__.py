"""Structured Streaming jobs that apply the batch rules incrementally as data arrives.

Each takes `Inputs` in which one or two tables are streams, and returns a `StreamJob`:

    inputs = read_inputs(spark, folder).with_tables(
        deliveries=read_stream(spark, landing_dir, "deliveries"))
    job = load_completeness(inputs, output)
    job.catch_up()          # or job.start(processingTime="1 minute")
    job.result().show()

No job sets an event-time watermark, because late-arriving data must never be dropped.
"""
