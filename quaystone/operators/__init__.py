"""DataFrame -> DataFrame building blocks.

* ``relational`` - projections, ordered dedup, unions, unpivot/pivot, value
  lists, scalars, series and date spines, lookups.
* ``joins``      - size-checked broadcast, star join, interval joins, as-of.
* ``messages``   - JSON messages, schema-id framing, envelopes, contracts.
* ``avro``       - Avro values of flat records.
* ``quality``    - data-quality checks returning violations.
* ``ranking``    - global row numbers and predecessors without a one-task sort.
"""
