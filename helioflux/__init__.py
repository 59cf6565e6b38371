"""helioflux: fleet solar-power and grid-carbon forecasting on Spark.

The package turns landed weather bulletins, JSON weather feeds, ready-made PV
estimates, meter readings and electricity-market reports into canonical
tables, models DC and AC power of every PV array of every site, computes and
forecasts the CO2 intensity of grid electricity per bidding zone, and keeps an
archive of every issued forecast beside a latest-value view.

Sub-packages:

* ``functions``: Column expressions (sun position, irradiance models, PV
  system models, time helpers).
* ``sources``: parsers for landed payloads (bulletins, JSON feeds, reports).
* ``operators``: DataFrame -> DataFrame steps (solar chain, grid cleaning,
  CO2 model, stores).
* ``plans``: end-to-end jobs and analyses built from the operators.
* ``streaming``: Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
