"""Sources and sinks: warehouse tables, the order topic, documents, publishing."""
