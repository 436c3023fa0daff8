"""The jobs.  Every public job takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a DataFrame; helpers taking DataFrames sit beside them."""
