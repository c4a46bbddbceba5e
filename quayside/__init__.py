"""quayside: turn messy daily CSV feeds into trusted analytical tables on Apache Spark.

Layers:

* bronze  - landed text rows plus lineage, structurally bad rows split into quarantine;
* silver  - typed current state, one row per key, business-rule quarantine, quality gate,
            deduplication and a strictly-newer merge (SCD type 1);
* gold    - business marts recomputed whole from silver;
* ledgers - batch, file and metric tables the pipeline writes about itself, and the
            monitoring queries over them.

Every transform is a pure ``DataFrame -> DataFrame`` function (``quayside.operators``);
reads live in ``quayside.sources``, writes in ``quayside.sinks``, composed jobs in
``quayside.plans`` and continuous variants in ``quayside.streaming``.
"""

from quayside.specs import ENTITIES, EntitySpec, entity

__all__ = ["ENTITIES", "EntitySpec", "entity"]
