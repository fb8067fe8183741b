"""Map data tables: base layers, market points, labels and fills. Rendering is left to a GIS."""
