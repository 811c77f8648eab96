"""Persist trained models so that later runs can score new rows."""

from cartlake.sources.versions import TableSet


class ModelStore(TableSet):
    """Stores a model's small parameters as JSON, and those that scale with the data as tables.

    Both are committed atomically, so scoring never mixes artifacts from different training runs.
    """

    @property
    def is_trained(self) -> bool:
        return "parameters" in self.notes

    @property
    def parameters(self) -> dict:
        if not self.is_trained:
            raise FileNotFoundError(f"{self.folder} holds no trained model")
        return self.notes["parameters"]

    def save(self, **parameters) -> None:
        """Commit ``parameters`` together with the tables that were written to this store."""
        self.notes["parameters"] = parameters
        self.commit()
