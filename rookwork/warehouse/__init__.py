"""The seven-table chess warehouse: constraints, loaders, reports and exports."""
