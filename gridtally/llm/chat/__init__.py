"""Chat data: ``layouts`` normalises mixed-schema records into turns; ``template`` renders turns as training text."""
