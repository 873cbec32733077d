"""Spark pipeline that turns quarterly company reports into a single validated table of figures.

``functions``  column expressions
``operators``  DataFrame transformations
``sources``    readers, writers and warehouse storage
``plans``      batch jobs that update a warehouse
``streaming``  streaming versions of the batch jobs
``queries``    predefined entry points over a directory of input tables
``llm``        optional: operators that prepare a text corpus for model training
"""

__version__ = "0.2.0"
