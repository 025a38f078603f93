"""A conformed profit-and-loss model over point-of-sale and ledger feeds with no shared location key."""

from tillbook.feeds import Feed
from tillbook.measures.evaluation import Slicers, evaluate
from tillbook.model import StarModel
from tillbook.session import build_session
from tillbook.sources.warehouse import Warehouse

__all__ = ["Feed", "Slicers", "StarModel", "Warehouse", "build_session", "evaluate"]
