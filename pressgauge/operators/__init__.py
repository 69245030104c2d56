"""DataFrame transformations that can be chained with ``DataFrame.transform``.

``cleaning``, ``enrichment`` and ``selection`` prepare events. ``overview``, ``signals``, ``stability``,
``actors``, ``network``, ``media`` and ``geography`` analyse them. ``grouping``, ``joins``, ``ranking``,
``scaling`` and ``series`` provide shared, general-purpose helpers.
"""
