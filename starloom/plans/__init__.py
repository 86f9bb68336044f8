"""Plans: the retail star, its warehouse loads, cubes, measures, reports and the second model."""
