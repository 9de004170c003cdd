"""Jobs and reports. Each is a function that takes ``(spark, source, settings)`` and returns a DataFrame.

``source`` specifies the location of the source tables; see :data:`ledgercast.sources.inputs.Source`. The
``sql`` directory holds a plain SQL definition, under the same name, of every result expressible in SQL.
"""
