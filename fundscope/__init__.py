"""fundscope: crowdfunding campaign exports cleaned, profiled and modelled with PySpark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame steps), ``plans`` (jobs over a folder of
tables) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
