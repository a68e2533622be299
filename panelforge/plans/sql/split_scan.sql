SELECT ticker, month_end, target, level_index, features FROM (
--@include scaled_features
) WHERE split = 'Validation'
