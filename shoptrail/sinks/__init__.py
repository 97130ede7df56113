"""Sinks for result tables. Both stores overwrite a task's rows atomically."""

from shoptrail.sinks.database import DatabaseStore, DatabaseTable
from shoptrail.sinks.folder import FolderStore, FolderTable

ResultStore = FolderStore | DatabaseStore
ResultTable = FolderTable | DatabaseTable
