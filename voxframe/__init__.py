"""voxframe: call and speech-transcript analytics on Spark DataFrames.

The library turns a telephone gateway's frame log, a speech recognizer's raw
JSON replies, audio archives and call recordings into queryable tables:
legs, packets, calls, utterances, words, speakers, keyword hits, recordings
and traffic reports.  Every job is a ``DataFrame -> DataFrame`` function in
``voxframe.operators``; ``voxframe.plans`` holds ready-made jobs that read a
folder of Parquet tables; ``voxframe.streaming`` holds the Structured
Streaming forms; ``voxframe.sinks`` writes results out.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's Python helpers by value when Spark ships them to workers.

    Executors then need no installed copy of the package: the vectorized
    audio and text helpers travel with the task like any lambda.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
