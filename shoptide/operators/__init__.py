"""DataFrame transformations.

A ``log`` argument follows the :data:`shoptide.sources.schemas.LOG` schema, and ``profiles`` follows
:data:`shoptide.sources.schemas.PROFILES`. Neither needs cleaning first: each operator handles
nulls, duplicate rows and invalid codes as described in its docstring.
"""
