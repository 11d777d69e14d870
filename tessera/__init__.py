"""tessera: Spark DataFrame jobs for four kinds of record work.

* a gym-visit warehouse: cleansing a dirty staging feed, loading it batch by
  batch into a star schema and keeping a manual-review quarantine;
* a hotel document collection: ingesting JSON exports and querying or
  rewriting their nested rooms, bookings and guests;
* a photo-sharing property graph: edge maintenance, fixed-length patterns,
  follow recommendations and whole-graph analytics;
* tic-tac-toe move logs: judging every attempted move by the game's rules and
  reporting each game's board and outcome.

Sub-packages:

``sources``    declared schemas, readers and safe writers
``functions``  column expressions shared by the operators
``operators``  DataFrame -> DataFrame building blocks
``plans``      end-to-end jobs over a folder of input tables
``streaming``  Structured Streaming variants of the jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
