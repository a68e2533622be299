--@include scaled_features
