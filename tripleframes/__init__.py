"""tripleframes: RDF graphs to entity records and search documents on Spark.

Triples are read from graph tables, recorded endpoint pages or a live
SPARQL endpoint; graph patterns select class members, their neighbours and
their owl:sameAs twins; per-source cleaning, a bag union and a grouping per
subject give one record per entity, from which a per-type schema and one
search document per subject are derived and written.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions and data-source classes of this package are shipped to Python
# workers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
