"""DataFrame operators over sale records, each a function from DataFrames to a DataFrame.

- ``cleaning``: column selection, dropping incomplete rows, exact-duplicate handling.
- ``profiling``: table shape, column profile, quality-rule counts, category frequencies.
- ``reports``: grouped trends and summaries, rankings, rollups, sketches.
- ``features``: ranked category dictionaries, encoding, calendar features, the seeded split.
- ``model``: the least-squares price model, scoring, metrics, saving and loading.
- ``feed``: typing and validation of records parsed from delivered CSV files.
- ``register``: the current register from added, changed and deleted records.
- ``requests``: resubmitted requests, unknown categories, model input for requests.
"""
