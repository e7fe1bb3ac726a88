"""The jobs. Each public job is ``job(spark, base) -> DataFrame`` where ``base`` is the
folder holding the input tables; the building blocks it composes take DataFrames."""
