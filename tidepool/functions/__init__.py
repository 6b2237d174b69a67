"""Column expressions shared by the operators; all run inside the JVM.

* :mod:`tidepool.functions.json` - decode JSON text into typed, variant-valued fields.
* :mod:`tidepool.functions.text` - UTF-8 handling and number/JSON formatting.
* :mod:`tidepool.functions.hashing` - MD5-based shard routing.
* :mod:`tidepool.functions.times` - parsing of timestamp parameters and payload times.
"""
