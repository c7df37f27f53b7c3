"""kedai: an e-commerce warehouse and data-quality engine on Apache Spark.

Raw landing tables (bronze) are typed into staging tables, modelled as a star
schema with type-2 history, and summarised into business marts. Declarative
checks measure every layer, gate the next one, and copy failing rows into
quarantine. Every step is a DataFrame transformation, so Catalyst plans it and
the cluster runs it; only sinks and gates trigger Spark actions.
"""

from kedai.session import AS_OF, build_session, ensure_utc

__all__ = ["AS_OF", "build_session", "ensure_utc"]
